"""DuckDB reference queries for the monitoring plans."""

from creditmart.plans.labels_sql import GOLD_LABELS
from creditmart.plans.scoring_sql import (
    IS_PRODUCTION_MODEL,
    SCORE_BACKFILL,
    leaves,
    scored,
)
from creditmart.plans.standard_sql import (
    FEATURE_LIST,
    FEATURES,
    build_ranking_metrics_sql,
)
from creditmart.plans.training_sql import TRAIN_TEST_ROWS, MODELLING_ROWS

SCORED_MODELLING_ROWS = f"""
SELECT *, model_predictions AS score FROM ({scored(MODELLING_ROWS, "period, label")})
"""

ROC_AUC_GINI = f"""
SELECT model_name, period, n_positive, n_negative, auc, gini
FROM ({build_ranking_metrics_sql(SCORED_MODELLING_ROWS, "model_name, period")})
"""

HARD_LABEL_AUC = f"""
SELECT model_name, period,
    count(*) FILTER (label = 1 AND score > 0.5) AS tp,
    count(*) FILTER (label = 1 AND score <= 0.5) AS fn,
    count(*) FILTER (label = 0 AND score > 0.5) AS fp,
    count(*) FILTER (label = 0 AND score <= 0.5) AS tn,
    (tp / nullif(tp + fn, 0) + tn / nullif(tn + fp, 0)) / 2 AS hard_auc
FROM ({SCORED_MODELLING_ROWS}) GROUP BY model_name, period
"""

_FEATURE_VALUES = f"""
SELECT * FROM (
    SELECT label, unnest({FEATURES}) AS feature, unnest([{FEATURE_LIST}]) AS score
    FROM ({TRAIN_TEST_ROWS})
) WHERE score IS NOT NULL
"""

FEATURE_AUC_RANKING = f"""
SELECT feature, coalesce(n_positive + n_negative, 0) AS n, auc,
    row_number() OVER (ORDER BY abs(advantage) DESC NULLS LAST, feature[4:]::INT)::INT AS place
FROM (SELECT unnest({FEATURES}) AS feature)
LEFT JOIN ({build_ranking_metrics_sql(_FEATURE_VALUES, "feature")}) USING (feature)
"""

_ABLATION_ROWS = f"""
SELECT *, unnest({["none", *FEATURES]}) AS muted FROM ({MODELLING_ROWS}) WHERE period = 'oot'
"""
_ABLATION_SCORES = f"""
SELECT *, model_predictions AS score
FROM ({scored(_ABLATION_ROWS, "muted, label", IS_PRODUCTION_MODEL, "muted")})
"""

FEATURE_IMPORTANCE = f"""
WITH aucs AS MATERIALIZED ({build_ranking_metrics_sql(_ABLATION_SCORES, "muted")})
SELECT feature, len([node FOR node IN nodes IF node.feature = feature])::INT AS n_splits,
    (SELECT auc FROM aucs WHERE muted = 'none') AS auc_full, auc AS auc_without
FROM (SELECT nodes, unnest(scaler).feature AS feature FROM model_bank WHERE {IS_PRODUCTION_MODEL})
LEFT JOIN aucs ON muted = feature
"""

BOOSTING_ROUND_LOSSES = f"""
WITH reached AS MATERIALIZED ({leaves(MODELLING_ROWS, "period, label")}), staged AS (
    SELECT row_id, model_name, period, label, count(*) OVER so_far AS n_trees,
        base_margin + sum(leaf_value) OVER so_far AS margin
    FROM reached WINDOW so_far AS (PARTITION BY row_id, model_name ORDER BY tree_no)
    UNION SELECT row_id, model_name, period, label, 0, base_margin FROM reached
)
SELECT model_name, period, n_trees::INT AS n_trees, count(*) AS n_rows,
    avg(-ln(abs(1 - label - 1 / (1 + exp(-margin))))) AS log_loss
FROM staged GROUP BY ALL
"""

_LABELLED_CLICKSTREAM = f"""
SELECT * FROM feature_clickstream SEMI JOIN ({GOLD_LABELS}) USING (customer_id, snapshot_date)
"""

SCORED_LABELS = f"""
SELECT model_name, snapshot_date, label, score
FROM ({GOLD_LABELS}) JOIN (
    SELECT model_name, customer_id, snapshot_date, max(model_predictions) AS score
    FROM ({scored(_LABELLED_CLICKSTREAM, "customer_id, snapshot_date")}) GROUP BY ALL
) USING (customer_id, snapshot_date)
"""

MONTHLY_MODEL_PERFORMANCE = f"""
SELECT model_name, snapshot_date, n_positive + n_negative AS n_labels,
    n_positive / n_labels AS default_rate, mean_score AS mean_prediction, auc, ks
FROM ({build_ranking_metrics_sql(SCORED_LABELS, "model_name, snapshot_date")})
"""

EXACT_MODEL_AUC = f"""
SELECT model_name, n_positive, n_negative, auc FROM ({build_ranking_metrics_sql(SCORED_LABELS, "model_name")})
"""

SCORE_DECILES = f"""
SELECT decile, count(*) AS n_labels, sum(label)::BIGINT AS n_defaults, min(score) AS min_prediction,
    avg(score) AS mean_prediction, avg(label) AS default_rate,
    sum(n_defaults) OVER (ORDER BY decile) / nullif(sum(n_defaults) OVER (), 0) AS captured_share
FROM (
    SELECT *, (1 + 10 * (rank() OVER (ORDER BY score DESC) - 1) // count(*) OVER ())::INT AS decile
    FROM ({SCORED_LABELS}) WHERE {IS_PRODUCTION_MODEL}
)
GROUP BY decile
"""


def _psi_sql(binned_sql: str, group_col: str, baseline_filter: str) -> str:
    """Build SQL for ``n_rows`` and ``psi`` per feature and group, from rows in bins 0 to 10."""
    return f"""
    WITH binned AS MATERIALIZED ({binned_sql}), baseline AS (
        SELECT feature, bin, count(*) / sum(count(*)) OVER (PARTITION BY feature) AS expected
        FROM binned WHERE {baseline_filter} GROUP BY feature, bin
    ), shares AS (
        SELECT feature, {group_col}, n_rows, greatest(coalesce(n, 0) / n_rows, 0.0001) AS a,
            greatest(coalesce(expected, 0), 0.0001) AS e, expected
        FROM (
            SELECT feature, {group_col}, count(*) AS n_rows, unnest(range(11)) AS bin
            FROM binned GROUP BY feature, {group_col}
        )
        LEFT JOIN (SELECT feature, {group_col}, bin, count(*) AS n FROM binned GROUP BY ALL)
            USING (feature, {group_col}, bin)
        LEFT JOIN baseline USING (feature, bin)
    )
    SELECT feature, {group_col}, n_rows,
        CASE WHEN count(expected) > 0 THEN sum((a - e) * ln(a / e)) END AS psi
    FROM shares GROUP BY ALL"""


def _decile_bins_sql(source_sql: str, group_col: str, baseline_filter: str) -> str:
    """Build SQL that bins feature values by the deciles of rows matching ``baseline_filter``."""
    return f"""
    WITH cells AS (
        SELECT {group_col}, unnest({FEATURES}) AS feature, unnest([{FEATURE_LIST}]) AS v FROM ({source_sql})
    ), cuts AS (
        SELECT feature,
            list_distinct([vs[ceil(k * len(vs) / 10)::BIGINT] FOR k IN range(1, 10)]) AS edges
        FROM (
            SELECT feature, list(v ORDER BY v) AS vs
            FROM cells WHERE v IS NOT NULL AND {baseline_filter} GROUP BY feature
        )
    )
    SELECT feature, {group_col},
        CASE WHEN v IS NULL THEN 10 ELSE coalesce(len([e FOR e IN edges IF e < v]), 0) END AS bin
    FROM cells LEFT JOIN cuts USING (feature)"""


_IN_BASELINE = "snapshot_date BETWEEN DATE '2023-07-01' AND DATE '2024-06-01'"
_MONTHLY_DECILES = _decile_bins_sql(
    "SELECT * FROM feature_clickstream WHERE day(snapshot_date) = 1",
    "snapshot_date",
    _IN_BASELINE,
)

FEATURE_DRIFT = f"""
SELECT * FROM ({_psi_sql(_MONTHLY_DECILES, "snapshot_date", _IN_BASELINE)})
WHERE snapshot_date > DATE '2024-06-01'
"""

FEATURE_INFORMATION_VALUE = f"""
SELECT feature, sum(n_rows)::BIGINT AS n_rows, max(psi) FILTER (label = 1) AS information_value
FROM ({_psi_sql(_decile_bins_sql(TRAIN_TEST_ROWS, "label", "true"), "label", "label = 0")})
GROUP BY feature
"""

_BINNED_SCORES = """
SELECT 'score' AS feature, snapshot_date, least(floor(10 * model_predictions), 9) AS bin
FROM predictions
"""

SCORE_DRIFT = f"""
WITH predictions AS MATERIALIZED ({SCORE_BACKFILL})
SELECT snapshot_date, n_rows, mean_prediction, psi
FROM ({_psi_sql(_BINNED_SCORES, "snapshot_date", _IN_BASELINE)}) JOIN (
    SELECT snapshot_date, avg(model_predictions) AS mean_prediction FROM predictions GROUP BY ALL
) USING (snapshot_date)
"""
