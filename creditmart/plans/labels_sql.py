"""DuckDB reference queries for the label plans."""

from creditmart.plans.standard_sql import (
    AMOUNT_COLUMNS,
    IN_MONTHS,
    LOAN_COLUMNS,
    each,
    number,
    parse_date_sql,
)


def _silver_loans_sql(source: str, date_filter: str = IN_MONTHS) -> str:
    amount_exprs = each(
        "CASE WHEN NOT isnan({0}) THEN {0} ELSE 0 END::FLOAT AS {0}", AMOUNT_COLUMNS
    )
    return f"""
    SELECT *, installment_num AS mob,
        CASE WHEN due_amt = 0 THEN 0
            ELSE TRY_CAST(ceil(overdue_amt::DOUBLE / due_amt::DOUBLE) AS INT)
        END AS installments_missed,
        CASE WHEN installments_missed > 0
            THEN TRY((snapshot_date - to_months(installments_missed))::DATE)
        END AS first_missed_date,
        CASE WHEN overdue_amt > 0 THEN snapshot_date - first_missed_date ELSE 0 END::INT AS dpd
    FROM (
        SELECT loan_id, customer_id, loan_start_date, coalesce(tenure, 0) AS tenure,
            coalesce(installment_num, 0) AS installment_num, {amount_exprs}, snapshot_date
        FROM {source} WHERE {date_filter}
    )"""


def _labels(source: str) -> str:
    return f"""
    SELECT loan_id, customer_id, CASE WHEN dpd >= 30 THEN 1 ELSE 0 END AS label,
        '30dpd_6mob' AS label_def, snapshot_date
    FROM ({_silver_loans_sql(source)}) WHERE mob = 6"""


BRONZE_LOANS = "SELECT * FROM lms_loan_daily WHERE snapshot_date = DATE '2023-01-01'"

SILVER_LOANS = _silver_loans_sql("lms_loan_daily")

ALL_STATEMENTS = _silver_loans_sql("lms_loan_daily", "true")

LOAN_HISTORIES = _silver_loans_sql("lms_loan_daily", "day(snapshot_date) = 1")

GOLD_LABELS = _labels("lms_loan_daily")

LABEL_BACKFILL = f"""
SELECT snapshot_date, count(mob) AS bronze_rows, count(mob) AS silver_rows,
    coalesce(sum(dpd), 0)::BIGINT AS dpd_total, count(*) FILTER (mob = 6) AS label_rows,
    count(*) FILTER (mob = 6 AND dpd >= 30) AS default_rows
FROM (SELECT (DATE '2023-01-01' + to_months(i::INT))::DATE AS snapshot_date FROM range(24) t(i))
LEFT JOIN ({SILVER_LOANS}) USING (snapshot_date)
GROUP BY snapshot_date
"""

LABEL_DEFINITION_STORE = f"""
SELECT loan_id, customer_id, CASE WHEN dpd >= days THEN 1 ELSE 0 END AS label,
    days || 'dpd_' || mob || 'mob' AS label_def, snapshot_date
FROM (SELECT *, unnest([30, 60, 90]) AS days FROM ({SILVER_LOANS}) WHERE mob IN (3, 6, 9))
"""

LABEL_STORE_PREVIEW = f"""
SELECT row_number() OVER (
        ORDER BY snapshot_date, loan_id NULLS LAST, customer_id NULLS LAST, label
    )::INT AS row_no, *, count(*) OVER () AS store_rows
FROM ({GOLD_LABELS})
QUALIFY row_no <= 20
"""

_LATEST_CORRECTIONS = """
SELECT * FROM lms_loan_corrections
WHERE loan_id IS NOT NULL AND snapshot_date IS NOT NULL AND change_kind IN ('upsert', 'delete')
QUALIFY row_number() OVER (
    PARTITION BY loan_id, snapshot_date ORDER BY received_at DESC, correction_id DESC
) = 1
"""

LOAN_CORRECTIONS_MERGE = f"""
SELECT {LOAN_COLUMNS}, NULL::BIGINT AS correction_id
FROM lms_loan_daily ANTI JOIN ({_LATEST_CORRECTIONS}) USING (loan_id, snapshot_date)
UNION ALL
SELECT {LOAN_COLUMNS}, correction_id FROM ({_LATEST_CORRECTIONS}) WHERE change_kind = 'upsert'
"""

LABEL_LATE_RERUN = f"""
SELECT *, snapshot_date IN (SELECT snapshot_date FROM ({_LATEST_CORRECTIONS})) AS rerun
FROM ({_labels(f"({LOAN_CORRECTIONS_MERGE})")})
"""

LABEL_RESTATEMENTS = f"""
SELECT loan_id, snapshot_date, old_label, new_label,
    CASE WHEN old_label IS NULL THEN 'added' WHEN new_label IS NULL THEN 'removed'
        ELSE 'flipped' END AS change_type
FROM (SELECT loan_id, snapshot_date, max(label) AS old_label FROM ({GOLD_LABELS}) GROUP BY ALL)
FULL JOIN (
    SELECT loan_id, snapshot_date, max(label) AS new_label FROM ({LABEL_LATE_RERUN}) GROUP BY ALL
) USING (loan_id, snapshot_date)
WHERE loan_id IS NOT NULL AND old_label IS DISTINCT FROM new_label
"""

_CSV_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",]*)'
_CSV_HEADER = "".join(LOAN_COLUMNS.split())

SPLIT_EXPORT_LINES = f"""
SELECT file_name,
    CASE WHEN line_text IN ('', '{_CSV_HEADER}') THEN 'skipped'
        WHEN regexp_full_match(line_text || ',', '({_CSV_FIELD_PATTERN},){{11}}') THEN 'accepted'
        ELSE 'rejected' END AS status,
    [
        nullif(CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        FOR field IN regexp_extract_all(line_text || ',', '({_CSV_FIELD_PATTERN}),', 1)
    ] AS fields
FROM lms_export_lines
"""

LOAN_CSV_INGEST = f"""
SELECT fields[1] AS loan_id, fields[2] AS customer_id, {parse_date_sql("fields[3]")} AS loan_start_date,
    TRY_CAST(trunc({number("fields[4]")}) AS INT) AS tenure,
    TRY_CAST(trunc({number("fields[5]")}) AS INT) AS installment_num,
    {", ".join(f"{number(f'fields[{i}]')} AS {name}" for i, name in enumerate(AMOUNT_COLUMNS, start=6))},
    {parse_date_sql("fields[11]")} AS snapshot_date
FROM ({SPLIT_EXPORT_LINES}) WHERE status = 'accepted'
"""

MATURED_LOANS = (
    f"SELECT * FROM ({SILVER_LOANS}) WHERE loan_start_date < DATE '2024-01-01'"
)

BAD_RATE_BY_MOB = f"""
SELECT mob, count(*) AS n_rows, count(*) FILTER (dpd >= 30) AS n_bad, n_bad / n_rows AS bad_rate
FROM ({MATURED_LOANS}) GROUP BY mob
"""

MATURED_LOAN_OUTCOMES = f"""
SELECT loan_id, customer_id, loan_start_date, snapshot_date, overdue_amt, balance, dpd,
    CASE WHEN dpd >= 30 THEN 1 ELSE 0 END AS dpd_flag
FROM ({MATURED_LOANS}) WHERE installment_num = 10
"""

EVER_DEFAULT_LABELS = f"""
SELECT loan_id, min(snapshot_date) FILTER (mob = 6) AS snapshot_date,
    (count(*) FILTER (mob = 6 AND dpd >= 30) > 0)::INT AS label,
    (count(*) FILTER (dpd >= 30) > 0)::INT AS ever_label,
    min(mob) FILTER (dpd >= 30) AS first_bad_mob, count(DISTINCT mob)::INT AS months_seen
FROM ({SILVER_LOANS}) WHERE loan_id IS NOT NULL AND mob BETWEEN 1 AND 6
GROUP BY loan_id HAVING max(mob) = 6
"""

LABEL_AGAINST_OUTCOME = f"""
WITH outcomes AS (
    SELECT loan_id, max(dpd_flag) = 1 AS ends_bad FROM ({MATURED_LOAN_OUTCOMES}) GROUP BY loan_id
), months AS (
    SELECT loan_id, ends_bad, mob, max(dpd) AS dpd
    FROM ({SILVER_LOANS}) JOIN outcomes USING (loan_id) GROUP BY ALL
)
SELECT dpd_threshold, mob, count(loan_id) AS n_loans,
    count(*) FILTER (dpd >= dpd_threshold) AS n_flagged, count(*) FILTER (ends_bad) AS n_bad,
    count(*) FILTER (ends_bad AND dpd >= dpd_threshold) AS n_caught,
    n_caught / nullif(n_flagged, 0) AS hit_rate, n_caught / nullif(n_bad, 0) AS capture_rate
FROM (SELECT unnest([30, 60, 90]) AS dpd_threshold, i::INT AS mob FROM range(1, 10) t(i))
LEFT JOIN months USING (mob)
GROUP BY dpd_threshold, mob
"""
