"""Reference DuckDB SQL for the queries on stored product records. Tests compare each query's result with its SQL."""

_WHITESPACE_PATTERN = r"[\t-\r\x1c-\x1f\x85\pZ]"
_DIGITS_PATTERN = r"[0-9]+(_[0-9]+)*"
_NUMBER_PATTERN = rf"(?i)[+-]?(({_DIGITS_PATTERN}([.,]({_DIGITS_PATTERN})?)?|[.,]{_DIGITS_PATTERN})(e[+-]?{_DIGITS_PATTERN})?|inf|infinity|nan)"


def _parse_number_sql(column: str) -> str:
    trimmed = f"regexp_replace({column}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"
    normalized = f"replace(replace({trimmed}, '_', ''), ',', '.')"
    return f"CASE WHEN regexp_full_match({trimmed}, '{_NUMBER_PATTERN}') THEN try_cast({normalized} AS DOUBLE) END"


def _valid_price_sql(column: str) -> str:
    return f"CASE WHEN isfinite({column}) AND {column} > 0 THEN {column} END"


def _attribute_values_sql(attr_key: str) -> str:
    return f"[a.attr_value FOR a IN attrs IF a.attr_key = '{attr_key}']"


_PARSED_CTES = f"""
numbers AS (
    SELECT *, {_parse_number_sql("list_price")} AS list_number, {_parse_number_sql("price")} AS page_number,
        {_parse_number_sql("price_old")} AS old_number
    FROM product_records
),
parsed AS (
    SELECT *, {_valid_price_sql("list_number")} AS list_value, {_valid_price_sql("page_number")} AS price_value,
        {_valid_price_sql("old_number")} AS claimed_old,
        [trim(v, ' ') FOR v IN {_attribute_values_sql("Штрихкод")}
            IF regexp_full_match(v, ' *[0-9]{{13}} *') AND trim(v, ' ') <> '0000000000000'] AS barcodes,
        [b FOR b IN breadcrumbs IF b IS NOT NULL] AS crumbs,
        if(layout = 'B' AND len(crumbs) > 1, crumbs[:-2], crumbs) AS trail
    FROM numbers
),
offers AS (FROM parsed QUALIFY row_number() OVER (PARTITION BY shop, run_at, url ORDER BY record_id) = 1),
latest AS (FROM parsed QUALIFY row_number() OVER (PARTITION BY shop, url ORDER BY run_at DESC, record_id) = 1),
runs AS (
    SELECT shop, run_at, lag(run_at) OVER (PARTITION BY shop ORDER BY run_at) AS previous_run_at
    FROM (SELECT DISTINCT shop, run_at FROM product_records)
)"""

_SORTED_CTE = f"""
sorted AS (
    SELECT *, row_number() OVER (PARTITION BY shop, run_at, layout ORDER BY
        coalesce(if(layout = 'A', sku, ({_attribute_values_sql("Артикул")})[1]), ''),
        coalesce(if(layout = 'A', '', ({_attribute_values_sql("Код товара")})[1]), ''),
        coalesce(product_name, ''), coalesce(if(layout = 'A', list_number, page_number), 0), url, record_id
    ) - 1 AS row_index
    FROM parsed
)"""

_FIXED_FIELD_NAMES = "'list_title', 'list_price', 'url', 'breadcrumbs', 'sku', 'name', 'price', 'price_old'"


def _named_attributes_ctes(reserved_names: str) -> str:
    return f"""
naming(record_id, pos, taken, attrs) AS (
    SELECT record_id, 0, [{reserved_names}], attrs FROM product_records
    UNION ALL
    SELECT record_id, pos + 1, list_append(taken, ([
        c FOR c IN [concat(attrs[pos + 1].attr_key, '_' || nullif(i, 0)) FOR i IN range(len(taken) + 1)]
        IF NOT list_contains(taken, c)])[1]), attrs
    FROM naming WHERE pos < len(attrs)
),
named AS (
    SELECT record_id, pos, taken[-1] AS attr_name, attrs[pos].attr_value AS attr_value FROM naming WHERE pos > 0
)"""


NORMALIZED_PRICES = f"""
WITH {_PARSED_CTES}
SELECT record_id, coalesce(list_number, 0) AS list_price_value, list_number IS NULL AS list_price_defaulted,
    coalesce(page_number, 0) AS price_value, page_number IS NULL AS price_defaulted,
    coalesce(old_number, 0) AS price_old_value, old_number IS NULL AS price_old_defaulted
FROM numbers
"""

UNIQUE_ATTRIBUTES = (
    f"WITH RECURSIVE {_named_attributes_ctes(_FIXED_FIELD_NAMES)} SELECT * FROM named"
)

BREADCRUMBS = f"""
WITH {_PARSED_CTES}
SELECT record_id, if(crumbs = [], '', array_to_string(crumbs, ' > ')) AS breadcrumbs, trail[-1] AS last_breadcrumb
FROM parsed
"""

EXPORT_ORDER = f"WITH {_PARSED_CTES}, {_SORTED_CTE} SELECT record_id, shop, run_at, layout, row_index FROM sorted"

_CELLS_CTES = f"""{_PARSED_CTES}, {_SORTED_CTE}, {_named_attributes_ctes(f"'run_at', {_FIXED_FIELD_NAMES}")},
cells AS (
    SELECT record_id, unnest(range(-9, 0)) AS pos, unnest(['run_at', {_FIXED_FIELD_NAMES}]) AS column_name,
        unnest([run_at::VARCHAR, list_title, list_price, url, array_to_string(crumbs, ' > '), sku, product_name,
            price, price_old]) AS cell
    FROM parsed
    UNION ALL SELECT * FROM named
)"""

WIDE_TABLE_COLUMNS = f"""
WITH RECURSIVE {_CELLS_CTES}
SELECT shop,
    (row_number() OVER (PARTITION BY shop ORDER BY min((run_at, layout, row_index, pos))) - 1)::INTEGER AS column_index,
    column_name, (SELECT count(*) FROM product_records r WHERE r.shop = s.shop) AS row_count,
    count(*) FILTER (cell <> '') AS filled_cells
FROM cells JOIN sorted s USING (record_id) GROUP BY shop, column_name
"""

EXPORTED_FIELDS = f"""
WITH RECURSIVE {_CELLS_CTES}
SELECT shop, column_name AS field_name, count(*) AS record_count, count(*) FILTER (cell <> '') AS filled_fields
FROM cells JOIN product_records USING (record_id) GROUP BY ALL
"""

CHEAPEST_PER_CATEGORY = f"""
WITH {_PARSED_CTES}
SELECT shop, run_at, list_title,
    (row_number() OVER (PARTITION BY shop, run_at, list_title ORDER BY price_value, url))::INTEGER AS price_rank,
    url, product_name, price_value
FROM offers WHERE list_title IS NOT NULL AND price_value IS NOT NULL QUALIFY price_rank <= 10
"""

PRICE_MISMATCHES = f"""
WITH {_PARSED_CTES}
SELECT record_id, shop, run_at, url, list_value, price_value AS page_value, list_value / price_value AS ratio
FROM parsed WHERE list_value <> price_value
"""

DISCOUNT_CHECK = f"""
WITH {_PARSED_CTES},
advertised AS (
    SELECT shop, run_at, url, price_value, claimed_old, (
        SELECT min(e.price_value) FROM offers e
        WHERE e.shop = o.shop AND e.url = o.url
            AND epoch_us(o.run_at) - epoch_us(e.run_at) BETWEEN 1 AND 720 * 3600000000
    ) AS prior_low
    FROM offers o WHERE claimed_old > price_value
)
SELECT *, CASE WHEN prior_low IS NULL THEN 'unknown' WHEN price_value < prior_low THEN 'lower' ELSE 'not_lower' END
    AS verdict
FROM advertised
"""

PRICE_INDEX = f"""
WITH {_PARSED_CTES},
links AS (
    SELECT r.shop, r.run_at, count(n.price_value / o.price_value) AS matched,
        coalesce(exp(avg(ln(n.price_value / o.price_value))), 1) AS link_ratio
    FROM runs r JOIN offers n USING (shop, run_at)
    LEFT JOIN offers o ON o.shop = r.shop AND o.run_at = r.previous_run_at AND o.url = n.url
    GROUP BY ALL
)
SELECT *, 100 * product(link_ratio) OVER (PARTITION BY shop ORDER BY run_at) AS price_index FROM links
"""

PRICE_COMPARISON = f"""
WITH {_PARSED_CTES},
lowest AS (
    SELECT barcode, shop, min(price_value) AS shop_price
    FROM (SELECT unnest(barcodes) AS barcode, shop, price_value FROM latest WHERE price_value IS NOT NULL) GROUP BY ALL
)
SELECT *, min(shop_price) OVER (PARTITION BY barcode) AS best_price, count(*) OVER (PARTITION BY barcode) AS shop_count,
    rank() OVER (PARTITION BY barcode ORDER BY shop_price) AS price_rank
FROM lowest QUALIFY shop_count > 1
"""

MONTHLY_PRICES = f"""
WITH {_PARSED_CTES}
SELECT list_title, date_trunc('month', make_timestamp(epoch_us(run_at)))::DATE AS month_start,
    list(price_value) AS prices
FROM offers WHERE list_title IS NOT NULL AND price_value IS NOT NULL GROUP BY ALL
"""

PRICE_PERIODS = f"""
WITH {_PARSED_CTES},
islands AS (
    SELECT *, row_number() OVER (PARTITION BY shop, url ORDER BY run_at)
        - row_number() OVER (PARTITION BY shop, url, price_value ORDER BY run_at) AS island
    FROM offers WHERE price_value IS NOT NULL
)
SELECT shop, url, min(run_at) AS valid_from,
    lead(min(run_at)) OVER (PARTITION BY shop, url ORDER BY min(run_at)) AS valid_to, price_value,
    count(*) AS observations
FROM islands GROUP BY shop, url, price_value, island
"""

CURRENT_CATALOG = """
SELECT shop, url, record_id, min(run_at) OVER (PARTITION BY shop, url) AS first_seen, run_at AS last_seen,
    product_name, price, run_at = max(run_at) OVER (PARTITION BY shop) AS listed
FROM product_records QUALIFY row_number() OVER (PARTITION BY shop, url ORDER BY run_at DESC, record_id) = 1
"""

RUN_DIFFERENCES = f"""
WITH {_PARSED_CTES},
n AS (FROM offers JOIN runs USING (shop, run_at) WHERE previous_run_at IS NOT NULL),
o AS (
    SELECT r.*, f.* EXCLUDE (shop, run_at) FROM runs r JOIN offers f ON f.shop = r.shop AND f.run_at = previous_run_at
)
SELECT shop, run_at, url, previous_run_at,
    CASE WHEN o.record_id IS NULL THEN 'added' WHEN n.record_id IS NULL THEN 'removed' ELSE 'changed'
    END AS change_kind,
    o.record_id AS old_record_id, n.record_id AS new_record_id, o.price AS old_price, n.price AS new_price
FROM n FULL JOIN o USING (shop, run_at, previous_run_at, url)
WHERE o.record_id IS NULL OR n.record_id IS NULL OR o.product_name IS DISTINCT FROM n.product_name
    OR o.list_price IS DISTINCT FROM n.list_price OR o.price IS DISTINCT FROM n.price
"""

CATEGORY_TREE = f"""
WITH {_PARSED_CTES}
SELECT shop, depth::INTEGER AS depth, array_to_string(trail[:depth], ' > ') AS category_path, count(*) AS listings,
    count(*) FILTER (depth = len(trail)) AS direct_listings, min(price_value) AS min_price,
    max(price_value) AS max_price
FROM (SELECT *, unnest(range(1, len(trail) + 1)) AS depth FROM latest) GROUP BY ALL
"""

ATTRIBUTE_PROFILE = f"""
WITH {_PARSED_CTES},
uses AS (
    SELECT DISTINCT record_id, list_title, a.attr_key, a.attr_value
    FROM (SELECT record_id, list_title, unnest(attrs) AS a FROM latest)
    WHERE list_title IS NOT NULL AND a.attr_key IS NOT NULL AND a.attr_value <> ''
),
held AS (SELECT *, count(*) OVER (PARTITION BY list_title, attr_key, attr_value) AS holders FROM uses)
SELECT list_title, attr_key, count(DISTINCT record_id) AS listings, count(DISTINCT record_id) / total AS fill_share,
    count(DISTINCT attr_value) AS distinct_values, first(attr_value ORDER BY holders DESC, attr_value) AS top_value
FROM held JOIN (SELECT list_title, count(*) AS total FROM latest GROUP BY ALL) USING (list_title)
GROUP BY list_title, attr_key, total
"""

_CONNECTED_COMPONENTS_SQL = """
reach(id, other) AS (SELECT id, id FROM identified UNION SELECT id, b FROM reach JOIN links ON a = other),
member AS (SELECT shop, url, min(other) AS group_id FROM identified JOIN reach USING (id) GROUP BY shop, url)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_listings,
    count(DISTINCT shop) OVER (PARTITION BY group_id) AS group_shops
FROM member"""

PRODUCT_GROUPS = f"""
WITH RECURSIVE {_PARSED_CTES},
identified AS (SELECT *, min(record_id) OVER (PARTITION BY shop, url) AS id FROM parsed),
marks AS (
    SELECT id, unnest([[b] FOR b IN barcodes]) AS mark FROM identified
    UNION SELECT id, unnest([[shop, c] FOR c IN {_attribute_values_sql("Код товара")} IF c <> '']) FROM identified
    UNION SELECT id, [shop, sku] FROM identified WHERE sku <> ''
),
links AS (SELECT DISTINCT a.id AS a, b.id AS b FROM marks a JOIN marks b USING (mark)),
{_CONNECTED_COMPONENTS_SQL}
"""

_SIMILAR_NAMES_CTES = r"""
named AS (
    SELECT record_id, shop, url, list_distinct(regexp_extract_all(lower(product_name), '[\pL\p{Nd}]+')) AS tokens
    FROM latest
),
words AS (SELECT record_id, shop, len(tokens) AS size, unnest(tokens) AS word FROM named),
links AS (
    SELECT x.record_id AS a, y.record_id AS b, x.shop <> y.shop AS across_shops,
        count(*) / (x.size + y.size - count(*)) AS similarity
    FROM words x JOIN words y USING (word)
    GROUP BY a, b, across_shops, x.size, y.size HAVING 5 * count(*) >= 4 * (x.size + y.size - count(*))
)"""

NAME_MATCHES = f"""
WITH {_PARSED_CTES}, {_SIMILAR_NAMES_CTES} SELECT a AS left_id, b AS right_id, similarity FROM links WHERE a < b AND across_shops
"""

NAME_GROUPS = f"""
WITH RECURSIVE {_PARSED_CTES}, {_SIMILAR_NAMES_CTES},
identified AS (SELECT shop, url, record_id AS id FROM named WHERE len(tokens) > 0),
{_CONNECTED_COMPONENTS_SQL}
"""
