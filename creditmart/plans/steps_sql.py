"""DuckDB reference queries for the individual job steps."""

from creditmart.plans import features_sql as features
from creditmart.plans import labels_sql as labels
from creditmart.plans import profiling_sql as profiling
from creditmart.plans import scoring_sql as scoring
from creditmart.plans import training_sql as training
from creditmart.plans.standard_sql import (
    AMOUNT_COLUMNS,
    FEATURE_LIST,
    IN_MONTHS,
    IN_DATE_RANGE,
    each,
    number,
    build_ranking_metrics_sql,
)

_ON_SCORING_DATE = "snapshot_date = DATE '2024-09-01'"

# Sources and sinks

SNAPSHOT_SCAN = f"SELECT * FROM ({labels.GOLD_LABELS}) WHERE {_ON_SCORING_DATE}"

STORE_SCAN = f"SELECT * FROM lms_loan_daily WHERE {IN_MONTHS}"

SNAPSHOT_SINK = (
    f"SELECT snapshot_date, count(*) AS n_rows FROM ({STORE_SCAN}) GROUP BY ALL"
)

PREDICTION_SINK = scoring.build_clickstream_scoring_sql(_ON_SCORING_DATE)

CSV_SINK = f"""
SELECT * REPLACE ({each("nullif({0}, '') AS {0}", features.ATTRIBUTE_STRING_COLUMNS)})
FROM features_attributes
"""

# Filters and projections

SNAPSHOT_FILTER = f"SELECT * FROM feature_clickstream WHERE {_ON_SCORING_DATE}"

DATE_RANGE_FILTER = f"SELECT * FROM features_attributes WHERE {IN_DATE_RANGE}"

MATURED_LOANS = labels.MATURED_LOANS

LOANS_AT_MOB = f"SELECT * FROM ({labels.SILVER_LOANS}) WHERE mob = 6"

DROP_INCOMPLETE = (
    f"SELECT * FROM features_financials WHERE {features.FINANCIALS_COMPLETE}"
)

DROP_SENTINELS = (
    f"SELECT * FROM features_financials WHERE {features.NO_FINANCIAL_PLACEHOLDER}"
)

STRIP_SUFFIX = f"""
SELECT * REPLACE ({each(features.STRIP_SUFFIX_TEMPLATE + " AS {0}", features.FINANCIAL_STRING_COLUMNS)})
FROM features_financials
"""

DROP_NEGATIVE = f"""
SELECT * FROM ({STRIP_SUFFIX})
WHERE {each(number("{0}") + " >= 0", features.FINANCIAL_COUNT_COLUMNS, " AND ")}
"""

KEEP_IN_RANGE = f"""
SELECT * FROM (
    SELECT * REPLACE ({each(features.STRIP_SUFFIX_TEMPLATE + " AS {0}", features.ATTRIBUTE_STRING_COLUMNS)})
    FROM features_attributes
) WHERE {number("age")} BETWEEN 0 AND 122
"""

ENFORCE_SCHEMA = f"SELECT * REPLACE ({each('{0}::FLOAT AS {0}', AMOUNT_COLUMNS)}) FROM lms_loan_daily"

CAST_REMAINING = f"""
SELECT * REPLACE ({each(number("{0}") + " AS {0}", features.FINANCIAL_NUMERIC_COLUMNS)})
FROM features_financials
"""

PROJECT_COLUMNS = f"""
SELECT customer_id, age, occupation, snapshot_date AS profile_date
FROM ({features.SILVER_ATTRIBUTES})
"""

SELECT_FEATURES = f"SELECT customer_id, {FEATURE_LIST} FROM feature_clickstream"

TAG_ROWS = (
    f"SELECT loan_id, snapshot_date, '30dpd_6mob' AS label_def FROM ({LOANS_AT_MOB})"
)

HISTORY_AGE_YEARS = f"""
SELECT customer_id, {features.HISTORY_YEARS} AS credit_history_age FROM features_financials
"""

FILL_NUMERIC = f"""
SELECT * REPLACE (
    {each("coalesce({0}, 0) AS {0}", ["tenure", "installment_num"])},
    {each("CASE WHEN NOT isnan({0}) THEN {0} ELSE 0 END AS {0}", AMOUNT_COLUMNS)}
) FROM lms_loan_daily
"""

# Delinquency columns and default flag


def _build_statements_sql(columns: str) -> str:
    return f"SELECT loan_id, snapshot_date, {columns} FROM ({labels.ALL_STATEMENTS})"


MONTHS_ON_BOOK = _build_statements_sql("loan_start_date, installment_num, mob")

INSTALLMENTS_MISSED = _build_statements_sql("due_amt, overdue_amt, installments_missed")

FIRST_MISSED_DATE = _build_statements_sql("installments_missed, first_missed_date")

DAYS_PAST_DUE = _build_statements_sql("overdue_amt, first_missed_date, dpd")

DEFAULT_FLAG = _build_statements_sql(
    "dpd, CASE WHEN dpd >= 30 THEN 1 ELSE 0 END AS dpd_flag"
)

# Joins and aggregations

JOIN_CUSTOMER_TABLES = features.GOLD_FEATURES

JOIN_LABELS_FEATURES = training.LABELS_WITH_FEATURES

ROW_COUNTS = "SELECT snapshot_date, count(*) AS n_rows FROM lms_loan_daily GROUP BY ALL"

ENTITY_STATS = f"SELECT customer_id, {features.FEATURE_STATS} FROM feature_clickstream GROUP BY ALL"

VALUE_COUNTS = """
SELECT occupation, count(*) AS n, row_number() OVER (ORDER BY n DESC, occupation)::INT AS place
FROM features_attributes WHERE occupation IS NOT NULL GROUP BY occupation
"""

SORT_ROWS = f"""
SELECT mob, count(*) AS n_rows, count(*) FILTER (dpd >= 30) AS n_bad, n_bad / n_rows AS bad_rate
FROM ({labels.SILVER_LOANS}) GROUP BY mob ORDER BY bad_rate DESC, mob
"""

HEAD_ROWS = f"""
SELECT row_number() OVER (ORDER BY customer_id, snapshot_date, {FEATURE_LIST})::INT AS row_no, *
FROM feature_clickstream QUALIFY row_no <= 20
"""

# Profiling of raw loan amounts

_LOANS = "SELECT * FROM lms_loan_daily"
_UNPIVOTED_AMOUNTS = profiling.unpivot_sql(_LOANS, AMOUNT_COLUMNS)

HISTOGRAM = profiling.histograms_sql(_UNPIVOTED_AMOUNTS)

DENSITY_CURVE = profiling.density_curves_sql(_UNPIVOTED_AMOUNTS)

QUANTILE = profiling.quantiles_sql(_UNPIVOTED_AMOUNTS, AMOUNT_COLUMNS)

TRIM_ABOVE_QUANTILE = """
SELECT * FROM lms_loan_daily WHERE loan_amt <= (
    SELECT quantile_cont(loan_amt, 0.99) FROM lms_loan_daily WHERE NOT isnan(loan_amt)
)
"""

CORRELATION_MATRIX = profiling.correlations_sql(_LOANS, AMOUNT_COLUMNS)

# Modelling

OUT_OF_TIME_SPLIT = f"""
SELECT *, {training.PERIOD} FROM ({labels.GOLD_LABELS}) WHERE {training.IN_TRAINING_WINDOW}
"""

STRATIFIED_SPLIT = f"SELECT * FROM ({training.build_split_sizes_sql(labels.GOLD_LABELS)}) WHERE n_rows > 0"

PREDICT_PROBABILITY = scoring.scored(
    training.MODELLING_ROWS,
    "loan_id, customer_id, snapshot_date, label, period",
    scoring.IS_PRODUCTION_MODEL,
)

_SCORES = f"SELECT *, model_predictions AS score FROM ({PREDICT_PROBABILITY})"

ROC_AUC = f"""
SELECT snapshot_date, n_positive, n_negative, auc FROM ({build_ranking_metrics_sql(_SCORES, "snapshot_date")})
"""

GINI = f"SELECT period, gini FROM ({build_ranking_metrics_sql(_SCORES, 'period')})"
