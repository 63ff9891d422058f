"""DuckDB reference queries for the scoring plans."""

from creditmart.plans.labels_sql import SILVER_LOANS
from creditmart.plans.standard_sql import FEATURE_LIST, FEATURES, IN_MONTHS

IS_PRODUCTION_MODEL = "model_name = 'credit_model_2024_06_01'"


def leaves(
    source_sql: str,
    columns: str,
    model_filter: str = "true",
    ablated_feature: str = "NULL",
) -> str:
    """Build SQL traversing the selected models' trees: one leaf per ``row_id``, model and tree.

    ``ablated_feature`` is a SQL expression naming a feature whose scaled value is set to 0.
    """
    return f"""
    WITH RECURSIVE numbered AS MATERIALIZED (
        SELECT row_number() OVER () AS row_id, *, [{FEATURE_LIST}] AS inputs FROM ({source_sql})
    ), tree_nodes AS MATERIALIZED (
        SELECT *, list_position({FEATURES}, feature) AS input_no
        FROM (SELECT model_name, base_margin, unnest(nodes, recursive := true) FROM model_bank)
        LEFT JOIN (SELECT model_name, unnest(scaler, recursive := true) FROM model_bank)
            USING (model_name, feature)
        WHERE {model_filter}
    ), walk AS (
        SELECT row_id, model_name, tree_no, node_no FROM numbered JOIN tree_nodes ON node_no = 0
        UNION ALL
        SELECT row_id, model_name, tree_no,
            CASE WHEN scaled IS NULL THEN missing_node WHEN scaled < threshold THEN low_node
                ELSE high_node END
        FROM (
            SELECT *, CASE WHEN feature = {ablated_feature} THEN 0 ELSE (inputs[input_no] - mean) / std END
                AS scaled
            FROM walk JOIN tree_nodes USING (model_name, tree_no, node_no)
            JOIN numbered USING (row_id)
            WHERE leaf_value IS NULL
        )
    )
    SELECT row_id, {columns}, model_name, base_margin, tree_no, leaf_value
    FROM walk JOIN tree_nodes USING (model_name, tree_no, node_no) JOIN numbered USING (row_id)
    WHERE leaf_value IS NOT NULL"""


def scored(
    source_sql: str,
    columns: str,
    model_filter: str = "true",
    ablated_feature: str = "NULL",
) -> str:
    """Build SQL that computes ``model_predictions`` for each input row and selected model."""
    return f"""
    SELECT {columns}, model_name, 1 / (1 + exp(-base_margin - sum(leaf_value))) AS model_predictions
    FROM ({leaves(source_sql, columns, model_filter, ablated_feature)})
    GROUP BY row_id, {columns}, model_name, base_margin"""


def build_clickstream_scoring_sql(date_filter: str, model_filter: str = "true") -> str:
    """Build SQL that scores the clickstream rows matching ``date_filter``."""
    source_sql = f"SELECT * FROM feature_clickstream WHERE {date_filter}"
    return scored(source_sql, "customer_id, snapshot_date", model_filter)


_IS_NEXT_MONTH = "snapshot_date = DATE '2025-01-01'"

SCORE_SNAPSHOT = build_clickstream_scoring_sql(
    "snapshot_date = DATE '2024-09-01'", IS_PRODUCTION_MODEL
)

SCORE_BACKFILL = build_clickstream_scoring_sql(IN_MONTHS, IS_PRODUCTION_MODEL)

PREDICTION_STORE_RERUN = f"""
SELECT model_name, snapshot_date, count(*) AS n_rows, avg(model_predictions) AS mean_prediction,
    CASE WHEN {IS_PRODUCTION_MODEL} AND (snapshot_date = DATE '2024-09-01' OR {_IS_NEXT_MONTH})
        THEN 2 ELSE 1 END AS run_no
FROM ({build_clickstream_scoring_sql(f"{IN_MONTHS} OR {_IS_NEXT_MONTH}")})
WHERE {IN_MONTHS} OR {IS_PRODUCTION_MODEL}
GROUP BY model_name, snapshot_date
"""

MONTHLY_RUN = f"""
WITH loans AS ({SILVER_LOANS.replace("2024-12-01", "2025-01-01")}), stored AS (
    SELECT 'bronze' AS store_name, snapshot_date, NULL::DOUBLE AS v FROM loans
    UNION ALL SELECT 'silver', snapshot_date, dpd FROM loans
    UNION ALL SELECT 'labels', snapshot_date, coalesce(dpd >= 30, false) FROM loans WHERE mob = 6
    UNION ALL SELECT 'predictions', snapshot_date, model_predictions
    FROM ({build_clickstream_scoring_sql(f"{IN_MONTHS} OR {_IS_NEXT_MONTH}", IS_PRODUCTION_MODEL)})
)
SELECT store_name, count(*) FILTER ({_IS_NEXT_MONTH}) AS new_rows, count(snapshot_date) AS total_rows,
    avg(v) FILTER ({_IS_NEXT_MONTH}) AS new_mean
FROM (SELECT unnest(['bronze', 'silver', 'labels', 'predictions']) AS store_name)
LEFT JOIN stored USING (store_name)
GROUP BY store_name
"""
