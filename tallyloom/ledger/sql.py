"""DuckDB reference SQL for the ledger queries. The tests compare each query's output against it.

Unlike the Spark jobs, these statements evaluate each posting individually with subqueries and plain window functions.
"""

_STRUCTURE_CODES = "('Структура расходов', 'Структура доходов')"

_UNIT_KEYS_CTE = f"""
held AS (
    SELECT u.company_id, u.unit_id, d.code = 'Структура расходов' AS expense, substr(v.str_value, 4) AS match_key
    FROM balance_units u JOIN prop_values v USING (unit_id) JOIN doc_props d USING (prop_id)
    WHERE v.unitcode = 'BalanceUnits' AND d.code IN {_STRUCTURE_CODES} AND length(v.str_value) > 3
)"""

_MATCHING_CTES = f"""{_UNIT_KEYS_CTE},
keyed AS (
    SELECT p.*, nullif(left(a.acc_number, 17), '') AS match_key,
        coalesce(p.company_id IN (SELECT company_id FROM companies) AND a.acc_balance = 1
            AND p.op_date >= DATE '2023-01-01' AND p.ext_status = 0, false) AS in_scope
    FROM postings p LEFT JOIN accounts a USING (account_id)
),
looked_up AS (
    SELECT k.*,
        (SELECT min(unit_id) FROM held h
         WHERE h.company_id = k.company_id AND h.match_key = k.match_key AND expense) AS by_expense,
        (SELECT min(unit_id) FROM held h
         WHERE h.company_id = k.company_id AND h.match_key = k.match_key AND NOT expense) AS by_income
    FROM keyed k
),
ruled AS (
    SELECT *, coalesce(by_expense, by_income) AS rule_unit, in_scope AND unit_debit IS NULL AS is_selected,
        CASE WHEN in_scope AND unit_debit IS NULL THEN coalesce(by_expense, by_income) END AS found
    FROM looked_up
),
missed AS (SELECT * FROM ruled WHERE is_selected AND found IS NULL)"""

_SUMMARY_CTE = """
summary AS (
    SELECT c.company_id, c.company_name,
        row_number() OVER (ORDER BY c.company_name NULLS LAST, c.company_id) AS company_order,
        count(r.posting_id) AS selected, count(r.posting_id) - count(found) AS not_found, count(found) AS updated
    FROM companies c LEFT JOIN ruled r ON r.company_id = c.company_id AND r.is_selected
    GROUP BY c.company_id, c.company_name
)"""

_LABELLED_MISSES_CTE = """
labelled AS (
    SELECT m.posting_id, m.company_id, m.operation_id, m.match_key,
        CASE WHEN o.operation_id IS NOT NULL
            THEN concat(operation_pref, '-', operation_numb, ', ', strftime(operation_date, '%d.%m.%Y'))
        END AS operation_label
    FROM missed m LEFT JOIN operations o ON o.operation_id = m.operation_id
)"""

TABLE_EXTENTS = """
SELECT 'postings' AS table_name, count(*) AS row_count, min(posting_id) AS first_id, max(posting_id) AS last_id
FROM postings
UNION ALL SELECT 'companies', count(*), min(company_id), max(company_id) FROM companies
UNION ALL SELECT 'accounts', count(*), min(account_id), max(account_id) FROM accounts
UNION ALL SELECT 'balance_units', count(*), min(unit_id), max(unit_id) FROM balance_units
UNION ALL SELECT 'prop_values', count(*), min(value_id), max(value_id) FROM prop_values
UNION ALL SELECT 'doc_props', count(*), min(prop_id), max(prop_id) FROM doc_props
UNION ALL SELECT 'operations', count(*), min(operation_id), max(operation_id) FROM operations
"""

POSTING_ACCOUNTS = """
SELECT posting_id, company_id, account_id, acc_balance, nullif(left(acc_number, 17), '') AS match_key
FROM postings JOIN accounts USING (account_id)
"""

UNREGISTERED_POSTINGS = "SELECT * FROM postings WHERE ext_status = 0"

ELIGIBLE_POSTINGS = f"""
WITH {_MATCHING_CTES} SELECT * FROM postings WHERE posting_id IN (SELECT posting_id FROM ruled WHERE is_selected)
"""

UNIT_PROPERTIES = """
SELECT value_id, u.company_id, unit_id, code, str_value
FROM balance_units u JOIN prop_values USING (unit_id) JOIN doc_props USING (prop_id)
WHERE unitcode = 'BalanceUnits'
"""

SMALLEST_UNITS = f"""
WITH {_UNIT_KEYS_CTE}
SELECT company_id, match_key, if(expense, 'Структура расходов', 'Структура доходов') AS code, min(unit_id) AS unit_id
FROM held GROUP BY ALL
"""

UNIT_LOOKUP = f"""
WITH {_UNIT_KEYS_CTE}
SELECT company_id, match_key,
    min(unit_id) FILTER (expense) AS expense_unit, min(unit_id) FILTER (NOT expense) AS income_unit,
    count(DISTINCT unit_id) FILTER (expense) AS expense_units,
    count(DISTINCT unit_id) FILTER (NOT expense) AS income_units,
    first(unit_id ORDER BY expense DESC, unit_id) AS unit_id,
    if(expense_units > 0, expense_units, income_units) > 1 AS ambiguous
FROM held GROUP BY company_id, match_key
"""

RESOLVED_UNITS = f"""
WITH {_MATCHING_CTES}
SELECT posting_id, company_id, match_key, found AS unit_id,
    CASE WHEN by_expense IS NOT NULL THEN 'expense' WHEN by_income IS NOT NULL THEN 'income' END AS matched_by
FROM ruled WHERE is_selected
"""

FILLED_POSTINGS = f"""
WITH {_MATCHING_CTES}
SELECT posting_id, operation_id, company_id, account_id, op_date,
    coalesce(found, unit_debit) AS unit_debit, coalesce(found, unit_credit) AS unit_credit, ext_status
FROM ruled
"""

BACKFILL_SUMMARY = f"WITH {_MATCHING_CTES}, {_SUMMARY_CTE} SELECT * FROM summary"

AUDIT_LINES = f"""
WITH {_MATCHING_CTES}, {_SUMMARY_CTE}, {_LABELLED_MISSES_CTE},
lines AS (
    SELECT company_id, 1 AS line_no, concat('==', company_name, '==') AS data2 FROM summary
    UNION ALL
    SELECT company_id, 1 + row_number() OVER (PARTITION BY company_id ORDER BY posting_id),
        concat('ХО ', operation_label,
            ': Не найдено ПБЕ со значением свойства Структура расходов или Структура доходов: ???', match_key)
    FROM labelled
    UNION ALL
    SELECT company_id, not_found + 2, 'Количество отобранных проводок с 01.01.2023: ' || selected || '.' FROM summary
    UNION ALL
    SELECT company_id, not_found + 3, 'Сколько раз не удалось найти ПБЕ: ' || not_found || '.' FROM summary
    UNION ALL
    SELECT company_id, not_found + 4, 'Сколько раз ПБЕ записано в проводку: ' || updated || '.' FROM summary
)
SELECT company_id, line_no, 'FILL_BALUNIT' AS job_tag, 'nCOMPANY=' || company_id AS data1, data2 FROM lines
"""

COUNTS_OF_TWO_RUNS = f"""
WITH {_MATCHING_CTES}, {_SUMMARY_CTE},
halves AS (SELECT *, company_order <= (SELECT count(*) // 2 FROM companies) AS early FROM summary)
SELECT 1 AS run_no, company_id, selected, not_found, updated FROM halves WHERE early
UNION ALL
SELECT 2, company_id, if(early, not_found, selected), not_found, if(early, 0, updated) FROM halves
"""

TRACE_OF_TWO_RUNS = f"""
WITH logged AS (
    SELECT (SELECT coalesce(max(rn), 0) FROM trace_log)
            + row_number() OVER (ORDER BY run_no, company_name NULLS LAST, company_id, line_no) AS rn,
        DATE '2024-01-08' + run_no AS date_stamp, 0 AS time_stamp, data1,
        CASE line_no - not_found
            WHEN 2 THEN regexp_replace(data2, '[0-9]+[.]$', selected || '.')
            WHEN 4 THEN regexp_replace(data2, '[0-9]+[.]$', updated || '.')
            ELSE data2 END AS data2
    FROM ({AUDIT_LINES}) JOIN ({COUNTS_OF_TWO_RUNS}) USING (company_id) JOIN companies USING (company_id)
    UNION ALL
    SELECT rn, date_stamp, time_stamp, data1, data2 FROM trace_log WHERE job_tag = 'FILL_BALUNIT'
)
SELECT row_number() OVER (ORDER BY date_stamp, time_stamp, rn) AS line_no, rn, date_stamp, data1, data2 FROM logged
"""

POSTINGS_PER_UNIT = f"""
WITH {_MATCHING_CTES}
SELECT company_id, found AS unit_id, count(*) AS posting_count, max(op_date) AS last_date
FROM ruled WHERE is_selected GROUP BY ALL
"""

CHANGE_SET = f"""
WITH {_MATCHING_CTES}
SELECT posting_id, company_id, found AS new_unit, if(by_expense IS NULL, 'income', 'expense') AS matched_by,
    unit_credit AS old_credit, coalesce(unit_credit <> found, false) AS credit_overwritten
FROM ruled WHERE found IS NOT NULL
"""

INPUT_FINDINGS = f"""
WITH unit_values AS (SELECT * FROM prop_values WHERE unitcode = 'BalanceUnits')
SELECT 'posting_company' AS check_name, posting_id AS row_id FROM postings ANTI JOIN companies USING (company_id)
UNION ALL SELECT 'posting_operation', posting_id FROM postings ANTI JOIN operations USING (operation_id)
UNION ALL SELECT 'posting_account', posting_id FROM postings ANTI JOIN accounts USING (account_id)
    WHERE account_id IS NOT NULL
UNION ALL SELECT 'posting_unit', posting_id FROM postings
    WHERE unit_debit IS NOT NULL AND unit_debit NOT IN (SELECT unit_id FROM balance_units)
        OR unit_credit IS NOT NULL AND unit_credit NOT IN (SELECT unit_id FROM balance_units)
UNION ALL SELECT 'posting_foreign_unit', posting_id FROM postings p
    LEFT JOIN balance_units d ON d.unit_id = unit_debit LEFT JOIN balance_units c ON c.unit_id = unit_credit
    WHERE d.company_id <> p.company_id OR c.company_id <> p.company_id
UNION ALL SELECT 'unit_company', unit_id FROM balance_units ANTI JOIN companies USING (company_id)
UNION ALL SELECT 'value_unit', value_id FROM unit_values ANTI JOIN balance_units USING (unit_id)
UNION ALL SELECT 'value_prop', value_id FROM unit_values ANTI JOIN doc_props USING (prop_id)
UNION ALL SELECT 'value_repeated', value_id FROM unit_values
    QUALIFY row_number() OVER (PARTITION BY unit_id, prop_id ORDER BY value_id) > 1
UNION ALL SELECT 'value_length', value_id FROM unit_values JOIN doc_props USING (prop_id)
    WHERE code IN {_STRUCTURE_CODES} AND coalesce(length(str_value), 0) NOT BETWEEN 4 AND 20
"""

SELECTION_FUNNEL = """
SELECT p.company_id,
    CASE WHEN c.company_id IS NULL THEN 'unknown_company'
        WHEN a.account_id IS NULL THEN 'no_account'
        WHEN acc_balance IS DISTINCT FROM 1 THEN 'off_balance'
        WHEN op_date IS NULL OR op_date < DATE '2023-01-01' THEN 'before_cutoff'
        WHEN ext_status IS DISTINCT FROM 0 THEN 'external_status'
        WHEN unit_debit IS NOT NULL THEN 'already_filled'
        ELSE 'selected' END AS stage,
    count(*) AS posting_count, count(DISTINCT operation_id) AS operation_count
FROM postings p LEFT JOIN companies c ON c.company_id = p.company_id LEFT JOIN accounts a ON a.account_id = p.account_id
GROUP BY ALL
"""

UNMATCHED_POSTINGS = (
    f"WITH {_MATCHING_CTES}, {_LABELLED_MISSES_CTE} SELECT * FROM labelled"
)

UNIT_CONFLICTS = f"""
WITH {_MATCHING_CTES}
SELECT posting_id, company_id, unit_debit, rule_unit,
    EXISTS (FROM held h WHERE h.company_id = r.company_id AND h.match_key = r.match_key AND h.unit_id = r.unit_debit)
        AS also_matches
FROM ruled r WHERE in_scope AND rule_unit <> unit_debit
"""

MONTHLY_COVERAGE = f"""
WITH {_MATCHING_CTES},
dated AS (SELECT *, date_trunc('month', op_date)::DATE AS month_start FROM ruled WHERE op_date >= DATE '2023-01-01')
SELECT CASE grouping(company_id, month_start) WHEN 0 THEN 'month' WHEN 1 THEN 'company' ELSE 'all' END AS grain,
    company_id, month_start, count(*) AS posting_count, count(unit_debit) AS filled_before,
    count(unit_debit) + count(found) AS filled_after, filled_after / nullif(posting_count, 0) AS share_after
FROM dated GROUP BY ROLLUP (company_id, month_start)
"""

SPLIT_OPERATIONS = f"""
WITH {_MATCHING_CTES}
SELECT operation_id, count(*) AS posting_count, count(found) AS updated,
    count(*) - count(coalesce(found, unit_debit)) AS still_empty,
    count(DISTINCT coalesce(found, unit_debit)) AS unit_count
FROM ruled GROUP BY operation_id HAVING updated > 0 AND (unit_count > 1 OR still_empty > 0)
"""

RANKED_MISSED_KEYS = f"""
WITH {_MATCHING_CTES}
SELECT company_id, match_key, count(*) AS posting_count, count(DISTINCT account_id) AS account_count,
    min(op_date) AS first_date, max(op_date) AS last_date,
    row_number() OVER (PARTITION BY company_id ORDER BY count(*) DESC, match_key NULLS LAST) AS key_rank
FROM missed GROUP BY company_id, match_key
"""

# DuckDB's levenshtein counts bytes, so check for an edit distance of 1 with character-based comparisons instead.
NEAR_MISS_UNITS = f"""
WITH {_MATCHING_CTES},
wanted AS (SELECT company_id, match_key AS a, count(*) AS posting_count FROM missed GROUP BY ALL),
offered AS (SELECT company_id, match_key AS b, min(unit_id) AS unit_id FROM held GROUP BY ALL)
SELECT company_id, a AS match_key, b AS candidate_key, unit_id, posting_count
FROM wanted JOIN offered USING (company_id)
WHERE abs(length(a) - length(b)) <= 1 AND list_bool_or([
    left(a, i) = left(b, i) AND (
        substr(a, i + 2) = substr(b, i + 2) OR substr(a, i + 1) = substr(b, i + 2)
        OR substr(a, i + 2) = substr(b, i + 1))
    FOR i IN range(18)])
"""

UNIT_GROUPS = f"""
WITH RECURSIVE {_UNIT_KEYS_CTE},
links AS (SELECT DISTINCT a.unit_id AS a, b.unit_id AS b FROM held a JOIN held b USING (company_id, match_key)),
reach(unit_id, other) AS (
    SELECT unit_id, unit_id FROM balance_units UNION SELECT unit_id, b FROM reach JOIN links ON a = other
),
member AS (SELECT unit_id, min(other) AS group_id FROM reach GROUP BY unit_id),
sizes AS (
    SELECT group_id, count(DISTINCT unit_id) AS group_units, count(DISTINCT match_key) AS group_keys
    FROM member LEFT JOIN held USING (unit_id) GROUP BY group_id
)
SELECT unit_id, company_id, group_id, group_units, group_keys
FROM balance_units JOIN member USING (unit_id) JOIN sizes USING (group_id)
"""

TRACE_REPORT = """
SELECT rn, row_number() OVER (ORDER BY date_stamp, time_stamp, rn) AS line_no, date_stamp, data1, data2,
    elapsed_time, (sum(elapsed_time) OVER ())::BIGINT AS total_elapsed
FROM trace_log WHERE job_tag = 'FILL_BALUNIT'
"""

COMPANY_PASSES = """
WITH lines AS (
    SELECT *, coalesce(starts_with(data2, '==') AND ends_with(data2, '=='), false) AS is_header,
        row_number() OVER (PARTITION BY job_tag, data1 ORDER BY date_stamp, time_stamp, rn) AS n
    FROM trace_log WHERE job_tag IS NOT NULL AND data1 IS NOT NULL
),
cut AS (SELECT *, count(*) FILTER (is_header OR n = 1) OVER (PARTITION BY job_tag, data1 ORDER BY n) AS pass_no
    FROM lines)
SELECT first(rn ORDER BY n) AS first_rn, job_tag, data1, pass_no, first(date_stamp ORDER BY n) AS start_date,
    bool_or(is_header) AS has_header, count(*) AS line_count, coalesce(sum(elapsed_time), 0)::BIGINT AS elapsed
FROM cut GROUP BY job_tag, data1, pass_no
"""

MONTHLY_ELAPSED_TIMES = """
SELECT job_tag, date_trunc('month', date_stamp)::DATE AS month_start, list(elapsed_time) AS elapsed_times
FROM trace_log WHERE job_tag IS NOT NULL AND elapsed_time IS NOT NULL GROUP BY ALL
"""

BASELINE_ACCURACIES = """
WITH filled AS (FROM postings WHERE unit_debit IS NOT NULL),
uses AS (
    SELECT company_id, account_id, unit_debit AS unit, count(*) AS n,
        sum(count(*)) OVER (PARTITION BY company_id, unit_debit) AS company_n
    FROM filled WHERE op_date < DATE '2023-10-01' GROUP BY company_id, account_id, unit_debit
),
of_company AS (SELECT company_id, first(unit ORDER BY company_n DESC, unit) AS by_company FROM uses GROUP BY ALL),
of_account AS (SELECT company_id, account_id, first(unit ORDER BY n DESC, unit) AS by_account FROM uses GROUP BY ALL)
SELECT count(*) FILTER (by_company = unit_debit) / count(*) AS company_baseline,
    count(*) FILTER (by_account = unit_debit) / count(*) AS account_baseline
FROM filled LEFT JOIN of_company USING (company_id) LEFT JOIN of_account USING (company_id, account_id)
WHERE op_date >= DATE '2023-10-01'
"""
