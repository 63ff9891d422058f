"""DuckDB reference queries for the streaming jobs' output once all input is processed."""

from creditmart.plans import labels_sql as labels
from creditmart.plans.features_sql import FEATURE_STATS
from creditmart.plans.scoring_sql import build_clickstream_scoring_sql
from creditmart.plans.standard_sql import parse_date_sql
from creditmart.plans.training_sql import LABELS_WITH_FEATURES

STREAM_CSV_LANDING = f"""
SELECT file_name, count(*) AS n_lines, count(*) FILTER (status = 'skipped') AS n_skipped,
    count(*) FILTER (status = 'rejected') AS n_rejected,
    count(*) FILTER (status = 'accepted') AS n_landed,
    count(*) FILTER (status = 'accepted' AND {parse_date_sql("fields[11]")} IS NULL) AS n_undated
FROM ({labels.SPLIT_EXPORT_LINES}) GROUP BY file_name
"""

STREAM_LABELS = labels.GOLD_LABELS

STREAM_BAD_RATE = f"""
SELECT snapshot_date, mob, count(*) AS n_rows, count(*) FILTER (dpd >= 30) AS n_bad,
    n_bad / n_rows AS bad_rate
FROM ({labels.SILVER_LOANS}) GROUP BY snapshot_date, mob
"""

STREAM_FIRST_DEFAULT = f"""
SELECT loan_id, first_default_date,
    max(dpd) FILTER (snapshot_date = first_default_date) AS dpd_at_default,
    (count(DISTINCT snapshot_date) FILTER (dpd >= 30))::INT AS bad_months, last_snapshot,
    bool_or(snapshot_date = last_snapshot AND overdue_amt > 0) AS in_arrears
FROM (
    SELECT *, min(snapshot_date) FILTER (dpd >= 30) OVER loan AS first_default_date,
        max(snapshot_date) OVER loan AS last_snapshot
    FROM ({labels.SILVER_LOANS}) WHERE loan_id IS NOT NULL WINDOW loan AS (PARTITION BY loan_id)
)
WHERE first_default_date IS NOT NULL
GROUP BY loan_id, first_default_date, last_snapshot
"""

STREAM_CORRECTIONS_UPSERT = labels.LOAN_CORRECTIONS_MERGE

STREAM_CLICKSTREAM_STATS = f"""
SELECT customer_id, count(*) AS n_rows, max(snapshot_date) AS last_snapshot, {FEATURE_STATS}
FROM feature_clickstream WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

STREAM_SCORING = f"""
SELECT * FROM ({build_clickstream_scoring_sql("snapshot_date >= (SELECT min(train_date) FROM model_bank)")})
WHERE model_name = (
    SELECT newest.model_name FROM model_bank newest WHERE train_date <= snapshot_date
    ORDER BY train_date DESC, newest.model_name DESC LIMIT 1
)
"""

STREAM_LABEL_FEATURE_JOIN = LABELS_WITH_FEATURES
