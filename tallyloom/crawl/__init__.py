"""Classification, link following and archiving of captured web pages, plus crawl monitoring."""
