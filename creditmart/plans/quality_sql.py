"""DuckDB reference queries for the data quality plans."""

from creditmart.plans import features_sql as features
from creditmart.plans.labels_sql import GOLD_LABELS, SPLIT_EXPORT_LINES
from creditmart.plans.quality import SOURCE_KEYS
from creditmart.plans.standard_sql import IN_DATE_RANGE, each, number, parse_date_sql
from creditmart.schemas import DOUBLE, LOANS
from creditmart.sources.raw import SCHEMAS

_COUNTS_NON_NEGATIVE = each(
    number(features.STRIP_SUFFIX_TEMPLATE) + " >= 0",
    features.FINANCIAL_COUNT_COLUMNS,
    " AND ",
)

CLEANING_REJECTS = f"""
SELECT * FROM (
    SELECT 'features_financials' AS source_name, customer_id, snapshot_date,
        CASE WHEN ({IN_DATE_RANGE}) IS NOT TRUE THEN 'date'
            WHEN NOT ({features.FINANCIALS_COMPLETE}) THEN 'null_value'
            WHEN NOT ({features.NO_FINANCIAL_PLACEHOLDER}) THEN 'placeholder'
            WHEN ({_COUNTS_NON_NEGATIVE}) IS NOT TRUE THEN 'bad_count'
            WHEN payment_of_min_amount IN ('NM', 'NM_') THEN 'min_amount_unknown' END AS reason
    FROM features_financials
    UNION ALL
    SELECT 'features_attributes', customer_id, snapshot_date,
        CASE WHEN ({IN_DATE_RANGE}) IS NOT TRUE THEN 'date'
            WHEN occupation IS NULL THEN 'null_value'
            WHEN occupation = '_______' THEN 'placeholder'
            WHEN ({each(number(features.STRIP_SUFFIX_TEMPLATE), ["age"])} BETWEEN 0 AND 122) IS NOT TRUE
                THEN 'bad_age' END
    FROM features_attributes
) WHERE reason IS NOT NULL
"""


def _build_key_audit_sql(source: str, key_cols: list[str]) -> str:
    key_not_null = each("{0} IS NOT NULL", key_cols, " AND ")
    return f"""
    SELECT '{source}' AS source_name, (SELECT count(*) FROM {source}) AS n_rows,
        (SELECT count(*) FROM {source} WHERE NOT ({key_not_null})) AS null_key_rows, count(*) AS n_keys,
        count(*) FILTER (n > 1) AS repeated_keys, count(*) FILTER (kinds > 1) AS conflicting_keys,
        coalesce(max(n), 0) AS max_rows_per_key
    FROM (
        SELECT count(*) AS n, count(DISTINCT whole_row) AS kinds
        FROM {source} whole_row WHERE {key_not_null} GROUP BY {", ".join(key_cols)}
    )"""


SOURCE_KEY_AUDIT = " UNION ALL ".join(
    _build_key_audit_sql(source, list(key_cols))
    for source, key_cols in SOURCE_KEYS.items()
)

SOURCE_COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{source}' AS source_name, '{field.name}' AS column_name, count(*) AS n_rows,
        count(*) - count(v) AS n_missing,
        count(*) FILTER (suffix(v::VARCHAR, '_')) AS n_trailing_underscore,
        count(DISTINCT v) AS n_distinct
    FROM (
        SELECT CASE WHEN {"NOT isnan(x)" if field.dataType == DOUBLE else "true"} THEN x END AS v
        FROM (SELECT {field.name} AS x FROM {source})
    )""" for source in SOURCE_KEYS for field in SCHEMAS[source])

CSV_TYPE_INFERENCE = f"""
WITH cells AS (
    SELECT file_name, unnest({LOANS.names}) AS column_name, unnest(fields) AS v,
        unnest({[field.dataType.simpleString() for field in LOANS]}) AS declared_type
    FROM ({SPLIT_EXPORT_LINES}) WHERE status = 'accepted'
), judged AS (
    SELECT *, CASE WHEN regexp_full_match(v, ' *[+-]?[0-9]+ *') THEN trim(v) END AS digits
    FROM cells
)
SELECT file_name, column_name, count(v) AS n_values,
    CASE WHEN n_values = 0 THEN 'string'
        WHEN count(TRY_CAST(digits AS INT)) = n_values THEN 'int'
        WHEN count(TRY_CAST(digits AS BIGINT)) = n_values THEN 'bigint'
        WHEN count({number("v")}) = n_values THEN 'double'
        WHEN count({parse_date_sql("v")}) = n_values THEN 'date'
        ELSE 'string' END AS inferred_type,
    declared_type,
    n_values = 0 OR declared_type IN (inferred_type, 'string')
        OR (declared_type = 'double' AND inferred_type IN ('int', 'bigint')) AS fits
FROM judged GROUP BY file_name, column_name, declared_type
"""

LOAN_HISTORY_AUDIT = """
WITH months AS (
    SELECT loan_id, snapshot_date, count(*) AS n, max(balance) AS balance, max(paid_amt) AS paid
    FROM lms_loan_daily WHERE loan_id IS NOT NULL AND day(snapshot_date) = 1 GROUP BY ALL
), compared AS (
    SELECT later.*, abs(earlier.balance - later.paid - later.balance) AS gap
    FROM months later LEFT JOIN months earlier
        ON earlier.loan_id = later.loan_id AND earlier.n = 1 AND later.n = 1
        AND earlier.snapshot_date + INTERVAL 1 MONTH = later.snapshot_date
)
SELECT loan_id, min(snapshot_date) AS first_snapshot, max(snapshot_date) AS last_snapshot,
    (date_diff('month', first_snapshot, last_snapshot) + 1 - count(*))::INT AS missing_months,
    (count(*) FILTER (n > 1))::INT AS repeated_months,
    (count(*) FILTER (gap > 0.005 AND NOT isnan(gap)))::INT AS balance_breaks
FROM compared GROUP BY loan_id
HAVING missing_months + repeated_months + balance_breaks > 0
"""

MONTH_SPINE = """
SELECT month::DATE AS snapshot_date, count(snapshot_date) AS n_rows
FROM (
    SELECT unnest(
        generate_series(date_trunc('month', min(snapshot_date)), max(snapshot_date), to_months(1))
    ) AS month
    FROM lms_loan_daily
) LEFT JOIN lms_loan_daily ON snapshot_date = month
GROUP BY month
"""

CUSTOMER_JOIN_COVERAGE = f"""
SELECT 'f' IN tables AS in_financials, 'a' IN tables AS in_attributes,
    'c' IN tables AS in_clickstream, 'l' IN tables AS has_label, count(*) AS n_customers
FROM (
    SELECT list(source) AS tables FROM (
        SELECT customer_id, 'f' AS source FROM ({features.SILVER_FINANCIALS})
        UNION SELECT customer_id, 'a' FROM ({features.SILVER_ATTRIBUTES})
        UNION SELECT customer_id, 'c' FROM ({features.SILVER_CLICKSTREAM})
        UNION SELECT customer_id, 'l' FROM ({GOLD_LABELS})
    ) WHERE customer_id IS NOT NULL GROUP BY customer_id
)
GROUP BY ALL
"""

LABEL_FEATURE_COVERAGE = f"""
SELECT snapshot_date, count(*) AS n_labels, count(*) FILTER (matches = 0) AS n_unmatched,
    count(*) FILTER (matches > 1) AS n_multiple, sum(greatest(matches, 1))::BIGINT AS n_joined,
    avg(label) FILTER (matches > 0) AS matched_default_rate,
    avg(label) FILTER (matches = 0) AS unmatched_default_rate
FROM (
    SELECT *, (
        SELECT count(*) FROM feature_clickstream c
        WHERE c.customer_id = l.customer_id AND c.snapshot_date = l.snapshot_date
    ) AS matches
    FROM ({GOLD_LABELS}) l
)
GROUP BY snapshot_date
"""
