"""Reference DuckDB SQL for the crawl queries that can be expressed in it. Tests compare each query with its SQL."""

_TRIAGED_CTES = r"""
markup AS (
    SELECT *, regexp_replace(html, '(?is)<!--.*?(?:-->|$)|(<script[^>]*>).*?(?:</script>|$)', '\1', 'g') AS tags
    FROM captures
),
triaged AS (
    SELECT *, CASE
        WHEN status IN (400, 403, 404, 408, 429, 500, 502, 503, 504, 522, 524) THEN 'retry_status'
        WHEN status NOT BETWEEN 200 AND 299 OR coalesce(html, '') = '' THEN 'failed'
        WHEN regexp_matches(tags, '(?i)<div\s([^>]*\s)?data-qa-error-block[\s=/>]|<uc-502-error-page[\s/>]')
            THEN 'error_page'
        WHEN regexp_matches(tags, '(?i:<script\s([^>]*\s)?src=)[^\s>]*/qauth_utm_v2\.js["''\s>]') THEN 'challenge'
        WHEN regexp_matches(tags, '(?i:<div\s([^>]*\s)?data-qa=)["'']?out-of-stock-lable["''\s>]') THEN 'out_of_stock'
        ELSE 'usable' END AS state
    FROM markup
)"""

CAPTURED_PAGES = """
SELECT capture_id, run_id, kind, coalesce(final_url, url) AS address, strlen(html) AS body_bytes,
    sha256(html) AS body_sha256
FROM captures
"""

PAGE_STATES = (
    f"WITH {_TRIAGED_CTES} SELECT capture_id, run_id, kind, state FROM triaged"
)

BEST_ATTEMPTS = f"""
WITH {_TRIAGED_CTES},
budgeted AS (SELECT *, CASE kind WHEN 'list_b' THEN 100 WHEN 'product_b' THEN 101 ELSE 15 END AS budget FROM triaged),
requests AS (
    SELECT min(capture_id) FILTER (state = 'usable' AND attempt <= budget) AS accepted, max(capture_id) AS latest,
        bool_or(attempt >= budget) AS spent, count(*) AS tries
    FROM budgeted GROUP BY run_id, kind, url
)
SELECT run_id, kind, url, capture_id, attempt, state,
    CASE WHEN accepted IS NOT NULL THEN 'usable' WHEN spent THEN 'exhausted' ELSE 'open' END AS outcome, tries
FROM requests JOIN triaged ON capture_id = coalesce(accepted, latest)
"""

REQUEST_RATES = """
WITH loads AS (
    SELECT shop, make_timestamp(epoch_us(captured_at))::DATE AS capture_date,
        count(*) OVER (PARTITION BY shop ORDER BY epoch_us(captured_at) RANGE 59999999 PRECEDING) AS n
    FROM captures
)
SELECT shop, capture_date, count(*) AS capture_count, max(n) AS peak_load, count(*) FILTER (n > 30) AS over_limit
FROM loads GROUP BY ALL
"""

REDIRECT_TARGETS = """
WITH RECURSIVE moves AS (
    SELECT url, first(final_url ORDER BY captured_at DESC, capture_id DESC) AS moved_to
    FROM captures WHERE final_url IS NOT NULL GROUP BY url HAVING moved_to <> url
),
walk(url, reached, visited) AS (
    SELECT url, moved_to, [url] FROM moves
    UNION ALL
    SELECT w.url, moved_to, list_append(visited, reached)
    FROM walk w JOIN moves m ON m.url = reached WHERE NOT list_contains(visited, reached)
),
ends AS (
    SELECT *, list_contains(visited, reached) AS looped FROM walk
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY len(visited) DESC) = 1
)
SELECT url, if(looped, NULL, reached) AS target, if(looped, NULL, len(visited))::INTEGER AS hops, looped FROM ends
"""

CRAWL_HEALTH = f"""
WITH {_TRIAGED_CTES}
SELECT shop, to_timestamp(floor(epoch_us(captured_at) / 600000000) * 600) AS window_start, count(*) AS capture_count,
    count(*) FILTER (attempt > 1) AS retries, count(*) FILTER (state = 'usable') AS usable,
    count(*) FILTER (state = 'challenge') AS challenges, count(*) FILTER (state = 'usable') / count(*) AS usable_share
FROM triaged GROUP BY ALL
"""
