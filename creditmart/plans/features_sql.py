"""DuckDB reference queries for the feature plans."""

from creditmart.plans.labels_sql import SILVER_LOANS
from creditmart.plans.standard_sql import FEATURES, IN_DATE_RANGE, each, number

FINANCIAL_COUNT_COLUMNS = [
    "num_bank_accounts",
    "num_of_loan",
    "delay_from_due_date",
    "num_of_delayed_payment",
]
FINANCIAL_NUMERIC_COLUMNS = [
    *FINANCIAL_COUNT_COLUMNS,
    "annual_income",
    "monthly_inhand_salary",
    "num_credit_card",
    "changed_credit_limit",
    "outstanding_debt",
    "credit_utilization_ratio",
    "total_emi_per_month",
    "amount_invested_monthly",
    "monthly_balance",
]
FINANCIAL_STRING_COLUMNS = [
    *FINANCIAL_NUMERIC_COLUMNS,
    "customer_id",
    "type_of_loan",
    "credit_mix",
    "credit_history_age",
    "payment_of_min_amount",
    "payment_behaviour",
]
ATTRIBUTE_STRING_COLUMNS = ["customer_id", "full_name", "age", "ssn", "occupation"]

STRIP_SUFFIX_TEMPLATE = "regexp_replace({0}, '_$', '')"
FINANCIALS_COMPLETE = each(
    "{0} IS NOT NULL", [*FINANCIAL_STRING_COLUMNS, "snapshot_date"], " AND "
)
NO_FINANCIAL_PLACEHOLDER = "changed_credit_limit <> '_' AND credit_mix <> '_' AND payment_behaviour <> '!@9#%8'"
HISTORY_YEARS = r"""
    TRY_CAST(regexp_extract(credit_history_age, '(\d+)\s+Years', 1) AS DOUBLE)
    + TRY_CAST(regexp_extract(credit_history_age, '(\d+)\s+Months', 1) AS DOUBLE) / 12"""
FEATURE_STATS = each("avg({0}) AS {0}_mean, stddev_samp({0}) AS {0}_std", FEATURES)

_SOURCES = {
    "financials": "features_financials",
    "attributes": "features_attributes",
    "clickstream": "feature_clickstream",
}

BRONZE_FEATURES = each(
    f"""
    SELECT '{{0}}' AS source_name, snapshot_date, count(*) AS n_rows,
        count(DISTINCT customer_id) AS n_customers
    FROM {{0}} WHERE {IN_DATE_RANGE} GROUP BY snapshot_date""",
    list(_SOURCES.values()),
    " UNION ALL ",
)

SILVER_FINANCIALS = f"""
SELECT * EXCLUDE (credit_history_age)
    REPLACE ({each(number("{0}") + " AS {0}", FINANCIAL_NUMERIC_COLUMNS)}),
    {HISTORY_YEARS} AS credit_history_age
FROM (
    SELECT * REPLACE ({each(STRIP_SUFFIX_TEMPLATE + " AS {0}", FINANCIAL_STRING_COLUMNS)})
    FROM features_financials
    WHERE {IN_DATE_RANGE} AND {FINANCIALS_COMPLETE} AND {NO_FINANCIAL_PLACEHOLDER}
)
WHERE {each(number("{0}") + " >= 0", FINANCIAL_COUNT_COLUMNS, " AND ")} AND payment_of_min_amount <> 'NM'
"""

SILVER_ATTRIBUTES = f"""
SELECT * REPLACE ({number("age")} AS age)
FROM (
    SELECT * REPLACE ({each(STRIP_SUFFIX_TEMPLATE + " AS {0}", ATTRIBUTE_STRING_COLUMNS)})
    FROM features_attributes WHERE {IN_DATE_RANGE} AND occupation <> '_______'
)
WHERE {number("age")} BETWEEN 0 AND 122
"""

SILVER_CLICKSTREAM = f"""
SELECT customer_id, {FEATURE_STATS} FROM feature_clickstream WHERE {IN_DATE_RANGE} GROUP BY customer_id
"""

GOLD_FEATURES = f"""
SELECT *
FROM (SELECT * EXCLUDE (snapshot_date, type_of_loan) FROM ({SILVER_FINANCIALS}))
JOIN (SELECT * EXCLUDE (snapshot_date, ssn) FROM ({SILVER_ATTRIBUTES})) USING (customer_id)
JOIN ({SILVER_CLICKSTREAM}) USING (customer_id)
"""

_STORED_TABLES = {
    **{
        ("bronze", name): f"SELECT * FROM {source} WHERE {IN_DATE_RANGE}"
        for name, source in _SOURCES.items()
    },
    ("silver", "financials"): SILVER_FINANCIALS,
    ("silver", "attributes"): SILVER_ATTRIBUTES,
    ("silver", "clickstream"): SILVER_CLICKSTREAM,
    ("gold", "features"): GOLD_FEATURES,
}

FEATURE_STORE_BUILD = " UNION ALL ".join(f"""
    SELECT '{layer}' AS layer, '{name}' AS table_name, count(*) AS n_rows,
        count(DISTINCT customer_id) AS n_customers,
        n_rows - (SELECT count(*) FROM ({query}) WHERE COLUMNS(*) IS NOT NULL) AS n_incomplete
    FROM ({query})""" for (layer, name), query in _STORED_TABLES.items())

CLICKSTREAM_STATS_REFRESH = f"""
SELECT customer_id, count(*) AS n_rows, {FEATURE_STATS}
FROM feature_clickstream WHERE {IN_DATE_RANGE} GROUP BY customer_id
"""

CUSTOMER_PROFILE_UPSERT = f"""
SELECT *, min(snapshot_date) OVER (PARTITION BY customer_id) AS first_seen
FROM ({SILVER_ATTRIBUTES}) WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY snapshot_date DESC, age DESC, occupation DESC, full_name DESC NULLS LAST,
        ssn DESC NULLS LAST
) = 1
"""

_DEMOGRAPHIC_COLUMNS = ["age", "occupation", "full_name"]
_FINANCIAL_PROFILE_COLUMNS = (
    """annual_income monthly_inhand_salary num_bank_accounts num_credit_card num_of_loan
    delay_from_due_date num_of_delayed_payment changed_credit_limit credit_mix outstanding_debt
    credit_utilization_ratio payment_of_min_amount total_emi_per_month amount_invested_monthly
    payment_behaviour monthly_balance credit_history_age""".split()
)


def _deduplicate_daily_sql(query: str, order_columns: list[str]) -> str:
    return f"""
    SELECT * FROM ({query}) WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, snapshot_date ORDER BY {each("{0} DESC NULLS LAST", order_columns)}
    ) = 1"""


CUSTOMER_PROFILE_HISTORY = f"""
WITH who AS ({_deduplicate_daily_sql(SILVER_ATTRIBUTES, _DEMOGRAPHIC_COLUMNS)}),
money AS ({_deduplicate_daily_sql(SILVER_FINANCIALS, _FINANCIAL_PROFILE_COLUMNS)}),
versions AS (
    SELECT days.*, {", ".join(_DEMOGRAPHIC_COLUMNS + _FINANCIAL_PROFILE_COLUMNS)}
    FROM (
        SELECT customer_id, snapshot_date FROM who
        UNION SELECT customer_id, snapshot_date FROM money
    ) AS days
    ASOF LEFT JOIN who USING (customer_id, snapshot_date)
    ASOF LEFT JOIN money USING (customer_id, snapshot_date)
    WINDOW timeline AS (PARTITION BY days.customer_id ORDER BY days.snapshot_date)
    QUALIFY {each("{0} IS DISTINCT FROM lag({0}) OVER timeline", _DEMOGRAPHIC_COLUMNS + _FINANCIAL_PROFILE_COLUMNS, " OR ")}
)
SELECT customer_id, snapshot_date AS valid_from,
    lead(snapshot_date) OVER (PARTITION BY customer_id ORDER BY snapshot_date) AS valid_to,
    * EXCLUDE (customer_id, snapshot_date)
FROM versions
"""

CLICKSTREAM_STATS_TO_DATE = f"""
SELECT customer_id, days.snapshot_date, count(*) AS n_rows, {FEATURE_STATS}
FROM (SELECT DISTINCT customer_id, snapshot_date FROM feature_clickstream WHERE {IN_DATE_RANGE}) days
JOIN (SELECT * FROM feature_clickstream WHERE {IN_DATE_RANGE}) earlier USING (customer_id)
WHERE earlier.snapshot_date <= days.snapshot_date
GROUP BY customer_id, days.snapshot_date
"""


def _as_of_join_sql(source: str, alias: str, columns: list[str]) -> str:
    return f"""
    ASOF LEFT JOIN (
        SELECT customer_id, snapshot_date AS {alias}_date, {each("avg({0}) AS {0}", columns)}
        FROM {source} WHERE snapshot_date IS NOT NULL GROUP BY customer_id, snapshot_date
    ) {alias} ON loans.customer_id = {alias}.customer_id AND loan_start_date >= {alias}_date"""


_FINANCIAL_INPUTS = [
    "annual_income",
    "outstanding_debt",
    "delay_from_due_date",
    "credit_history_age",
]

APPLICATION_TIME_FEATURES = f"""
SELECT loan_id, loans.customer_id, snapshot_date, CASE WHEN dpd >= 30 THEN 1 ELSE 0 END AS label,
    loan_start_date, clickstream.* EXCLUDE (customer_id), financials.* EXCLUDE (customer_id),
    attributes.* EXCLUDE (customer_id)
FROM (SELECT * FROM ({SILVER_LOANS}) WHERE mob = 6) loans
{_as_of_join_sql("feature_clickstream", "clickstream", FEATURES)}
{_as_of_join_sql(f"({SILVER_FINANCIALS})", "financials", _FINANCIAL_INPUTS)}
{_as_of_join_sql(f"({SILVER_ATTRIBUTES})", "attributes", ["age"])}
"""

REPAYMENT_HISTORY_FEATURES = f"""
WITH history AS (
    SELECT * FROM ({SILVER_LOANS}) WHERE loan_id IS NOT NULL AND customer_id IS NOT NULL
), records AS (
    SELECT starts.customer_id, starts.loan_start_date, count(DISTINCT loan_id) AS prior_loans,
        count(DISTINCT loan_id) FILTER (dpd >= 30) AS prior_bad_loans, max(dpd) AS prior_max_dpd,
        max(snapshot_date) FILTER (dpd >= 30) AS last_bad_date
    FROM (SELECT DISTINCT customer_id, loan_start_date FROM history) starts
    LEFT JOIN history
        ON history.customer_id = starts.customer_id AND snapshot_date < starts.loan_start_date
    GROUP BY ALL
)
SELECT *
FROM (SELECT DISTINCT loan_id, customer_id, loan_start_date FROM history)
JOIN records USING (customer_id, loan_start_date)
"""
