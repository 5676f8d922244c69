"""DuckDB reference SQL for the corpus queries that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase

COPY_GROUPS = f"""
    WITH normalised AS (
        SELECT doc_id, translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}') AS content FROM documents
    )
    SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
           row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept, sha256(content) AS text_sha256
    FROM normalised WINDOW copies AS (PARTITION BY content)
"""

# Sources reach their caps in ascending order of size / weight. The word budget per unit of weight is the maximum,
# over all prefixes of that order, of what remains for the other sources once the prefix is capped.
SOURCE_TARGETS = r"""
    WITH sized AS (
        SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents
    ), sources AS (
        SELECT source, sum(size)::BIGINT AS source_size,
               (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1 AS weight
        FROM sized GROUP BY source
    ), levels AS (
        SELECT (3 * sum(source_size) OVER later - 2 * sum(source_size) OVER ()) / sum(weight) OVER later AS level
        FROM sources
        WINDOW later AS (ORDER BY source_size / weight, source ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
    )
    SELECT doc_id, size, source_size, least(weight * (SELECT max(level) FROM levels), 3 * source_size) AS target
    FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""
