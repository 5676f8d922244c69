"""Publish files to topics, archive consumer poll results, and validate and monitor message traffic."""
