"""DuckDB reference queries for the training plans that do not depend on random sampling."""

from creditmart.plans.labels_sql import GOLD_LABELS
from creditmart.plans.standard_sql import (
    FEATURE_LIST,
    FEATURES,
    each,
    round_half_even_sql,
)

IN_TRAINING_WINDOW = "snapshot_date BETWEEN DATE '2023-07-01' AND DATE '2024-08-31'"
PERIOD = "CASE WHEN snapshot_date >= DATE '2024-07-01' THEN 'oot' ELSE 'train_test' END AS period"

LABELS_WITH_FEATURES = f"""
SELECT loan_id, customer_id, snapshot_date, label, label_def, {FEATURE_LIST}
FROM ({GOLD_LABELS}) LEFT JOIN feature_clickstream USING (customer_id, snapshot_date)
"""

MODELLING_ROWS = (
    f"SELECT *, {PERIOD} FROM ({LABELS_WITH_FEATURES}) WHERE {IN_TRAINING_WINDOW}"
)


def build_split_sizes_sql(source_sql: str) -> str:
    """Build SQL that computes ``n_rows`` per split and label for a stratified train-test split."""
    return f"""
    WITH shares AS (
        SELECT label, count(*) AS n, sum(n) OVER () AS size, (size + 4) // 5 AS places,
            places * n // size AS sure, places * n % size AS remainder
        FROM ({source_sql}) GROUP BY label
    ), sizes AS (
        SELECT label, n, sure + (
            row_number() OVER (ORDER BY remainder DESC, label) <= places - sum(sure) OVER ()
        )::INT AS test
        FROM shares
    )
    SELECT unnest(['train', 'test']) AS split, label, unnest([n - test, test])::BIGINT AS n_rows
    FROM sizes"""


TRAIN_TEST_ROWS = f"SELECT * FROM ({MODELLING_ROWS}) WHERE period = 'train_test'"

SPLIT_STATS = f"""
SELECT split, coalesce(sum(n), 0)::BIGINT AS n_rows,
    coalesce(sum(n * label), 0)::BIGINT AS n_defaults,
    {round_half_even_sql("n_defaults", "n_rows", 2)} AS label_rate
FROM (SELECT unnest(['train', 'test', 'oot']) AS split) LEFT JOIN (
    SELECT split, label, n_rows AS n FROM ({build_split_sizes_sql(TRAIN_TEST_ROWS)})
    UNION ALL SELECT period, label, 1 FROM ({MODELLING_ROWS}) WHERE period = 'oot'
) USING (split)
GROUP BY split
"""

SCALER_FIT = f"""
SELECT feature, count(v) AS n, avg(v) AS mean,
    CASE WHEN count(DISTINCT v) > 1 THEN stddev_pop(v) ELSE 1 END AS scale
FROM (SELECT unnest({FEATURES}) AS feature) LEFT JOIN (
    SELECT unnest({FEATURES}) AS feature, unnest([{FEATURE_LIST}]) AS v FROM ({TRAIN_TEST_ROWS})
) USING (feature)
GROUP BY feature
"""

SCALER_TRANSFORM = f"""
WITH scaler AS MATERIALIZED ({SCALER_FIT})
SELECT loan_id, customer_id, snapshot_date, label, period,
    {each("(SELECT ({0} - mean) / scale FROM scaler WHERE feature = '{0}') AS {0}", FEATURES)}
FROM ({MODELLING_ROWS})
"""
