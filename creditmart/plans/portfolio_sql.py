"""DuckDB reference queries for the portfolio plans."""

from creditmart.plans.labels_sql import LOAN_HISTORIES, SILVER_LOANS
from creditmart.plans.scoring_sql import SCORE_BACKFILL

VINTAGE_CURVES = f"""
WITH dated AS (
    SELECT loan_id, date_trunc('month', loan_start_date)::DATE AS vintage, mob, dpd,
        min(mob) FILTER (dpd >= 30) OVER (PARTITION BY loan_id, vintage) AS first_bad_mob
    FROM ({SILVER_LOANS}) WHERE loan_id IS NOT NULL AND loan_start_date IS NOT NULL
)
SELECT vintage, mob, count(DISTINCT loan_id) AS n_loans,
    count(DISTINCT loan_id) FILTER (dpd >= 30) AS n_bad,
    count(DISTINCT loan_id) FILTER (first_bad_mob <= mob) AS n_ever_bad,
    n_bad / n_loans AS bad_rate, n_ever_bad / n_loans AS ever_bad_rate
FROM dated GROUP BY vintage, mob
"""

DEFAULT_SURVIVAL_CURVE = f"""
WITH lives AS (
    SELECT min(mob) AS first_mob, max(mob) AS last_mob, min(mob) FILTER (dpd >= 30) AS bad_mob
    FROM ({LOAN_HISTORIES}) WHERE loan_id IS NOT NULL AND mob > 0 GROUP BY loan_id
)
SELECT *, 1 - product(1 - hazard) OVER (ORDER BY mob) AS cumulative_default_rate
FROM (
    SELECT mob, count(*) AS n_at_risk, count(*) FILTER (bad_mob = mob) AS n_defaults,
        n_defaults / n_at_risk AS hazard
    FROM (SELECT DISTINCT bad_mob AS mob FROM lives)
    JOIN lives ON mob BETWEEN first_mob AND coalesce(bad_mob, last_mob)
    GROUP BY mob
)
"""

DEFAULT_RECOVERIES = f"""
WITH states AS MATERIALIZED (
    SELECT loan_id, snapshot_date, max(dpd) AS dpd, max(balance)::DOUBLE AS balance,
        max(paid_amt)::DOUBLE AS paid
    FROM ({LOAN_HISTORIES}) WHERE loan_id IS NOT NULL GROUP BY ALL
), defaults AS (
    SELECT loan_id, min(snapshot_date) AS default_date, arg_min(balance, snapshot_date) AS owed
    FROM states WHERE dpd >= 30 GROUP BY loan_id
), per_loan AS (
    SELECT defaults.loan_id, default_date, owed, calendar.snapshot_date, sum(paid) AS paid
    FROM defaults
    JOIN (SELECT DISTINCT snapshot_date FROM states) AS calendar
        ON calendar.snapshot_date > default_date
    LEFT JOIN states ON states.loan_id = defaults.loan_id
        AND states.snapshot_date > default_date AND states.snapshot_date <= calendar.snapshot_date
    GROUP BY ALL
)
SELECT default_date, snapshot_date,
    date_diff('month', default_date, snapshot_date)::INT AS months_since,
    count(*) AS n_loans, sum(owed) AS exposure, coalesce(sum(paid), 0) AS recovered,
    CASE WHEN exposure > 0 THEN recovered / exposure END AS recovery_rate
FROM per_loan GROUP BY default_date, snapshot_date
"""

_STATES = f"""
SELECT loan_id, snapshot_date, max(dpd) AS worst, max(balance) AS balance,
    max(overdue_amt) AS overdue_amt,
    CASE WHEN worst IS NULL THEN 'unknown' WHEN worst = 0 THEN 'current'
        WHEN worst < 30 THEN '1-29' WHEN worst < 60 THEN '30-59' WHEN worst < 90 THEN '60-89'
        ELSE '90+' END AS bucket
FROM ({SILVER_LOANS}) WHERE loan_id IS NOT NULL GROUP BY loan_id, snapshot_date
"""

_STATES_WITH_NEXT = f"""
SELECT now.*, later.bucket AS next_bucket, later.overdue_amt AS next_overdue
FROM ({_STATES}) now LEFT JOIN ({_STATES}) later
    ON later.loan_id = now.loan_id AND later.snapshot_date = now.snapshot_date + INTERVAL 1 MONTH
"""

PORTFOLIO_DELINQUENCY = f"""
SELECT snapshot_date, bucket, count(*) AS n_loans, sum(balance::DOUBLE) AS total_balance,
    sum(overdue_amt::DOUBLE) AS total_overdue,
    n_loans / sum(n_loans) OVER (PARTITION BY snapshot_date) AS loan_share
FROM ({_STATES}) GROUP BY snapshot_date, bucket
"""

ROLL_RATES = f"""
SELECT snapshot_date, bucket AS from_bucket, coalesce(next_bucket, 'absent') AS to_bucket,
    count(*) AS n_loans,
    n_loans / sum(n_loans) OVER (PARTITION BY snapshot_date, bucket) AS roll_rate
FROM ({_STATES_WITH_NEXT}) WHERE snapshot_date < DATE '2024-12-01'
GROUP BY snapshot_date, bucket, next_bucket
"""

DELINQUENCY_PROJECTION = f"""
WITH RECURSIVE buckets AS (
    SELECT unnest(['current', '1-29', '30-59', '60-89', '90+', 'unknown', 'absent']) AS bucket
), moves AS (
    SELECT from_bucket, to_bucket, sum(n_loans) AS n FROM ({ROLL_RATES}) GROUP BY ALL
), chances AS MATERIALIZED (
    SELECT a.bucket AS source, b.bucket AS target,
        coalesce(coalesce(n, 0) / sum(n) OVER (PARTITION BY a.bucket), (a.bucket = b.bucket)::INT)
            AS chance
    FROM buckets a JOIN buckets b ON true
    LEFT JOIN moves ON from_bucket = a.bucket AND to_bucket = b.bucket
), book AS (
    SELECT 0 AS months_ahead, bucket, coalesce(n_loans, 0)::DOUBLE AS expected_loans
    FROM buckets LEFT JOIN (
        SELECT * FROM ({PORTFOLIO_DELINQUENCY}) WHERE snapshot_date = DATE '2024-12-01'
    ) USING (bucket)
    UNION ALL
    SELECT months_ahead + 1, target, sum(expected_loans * chance)
    FROM book JOIN chances ON source = bucket WHERE months_ahead < 12 GROUP BY ALL
)
SELECT * FROM book
"""

DELINQUENCY_SPELLS = f"""
SELECT loan_id, min(snapshot_date) AS spell_start, spell_end, count(*)::INT AS n_months,
    max(worst) AS max_dpd,
    bool_or(snapshot_date = spell_end AND next_bucket IS NOT NULL) AS cured
FROM (
    SELECT *, min(snapshot_date) FILTER (coalesce(next_overdue, 0) <= 0)
        OVER (PARTITION BY loan_id ORDER BY snapshot_date DESC) AS spell_end
    FROM ({_STATES_WITH_NEXT}) WHERE overdue_amt > 0
)
GROUP BY loan_id, spell_end
"""

CUSTOMER_EXPOSURE = f"""
SELECT customer_id, snapshot_date, count(*) AS n_loans, count(*) FILTER (dpd >= 30) AS n_bad_loans,
    sum(balance::DOUBLE) AS total_balance, sum(overdue_amt::DOUBLE) AS total_overdue,
    max(dpd) AS worst_dpd
FROM (
    SELECT customer_id, snapshot_date, loan_id, max(dpd) AS dpd, max(balance) AS balance,
        max(overdue_amt) AS overdue_amt
    FROM ({SILVER_LOANS}) WHERE customer_id IS NOT NULL AND loan_id IS NOT NULL GROUP BY ALL
)
GROUP BY customer_id, snapshot_date
"""

_PERFORMING = f"""
SELECT * FROM ({CUSTOMER_EXPOSURE})
LEFT JOIN (
    SELECT customer_id, snapshot_date, max(model_predictions) AS score
    FROM ({SCORE_BACKFILL}) GROUP BY ALL
) USING (customer_id, snapshot_date)
WHERE total_balance > 0 AND worst_dpd < 30
"""

TOP_RISK_BORROWERS = f"""
SELECT snapshot_date,
    row_number() OVER (PARTITION BY snapshot_date ORDER BY score DESC, customer_id)::INT AS place,
    customer_id, score AS model_predictions, total_balance
FROM ({_PERFORMING}) WHERE score IS NOT NULL
QUALIFY place <= 100
"""

BALANCE_AT_RISK = f"""
SELECT snapshot_date, count(*) AS n_borrowers, count(score) AS n_scored,
    sum(total_balance) AS performing_balance,
    coalesce(sum(total_balance) FILTER (score IS NOT NULL), 0) AS scored_balance,
    coalesce(sum(total_balance * score), 0) AS balance_at_risk,
    balance_at_risk / nullif(scored_balance, 0) AS risk_share
FROM ({_PERFORMING}) GROUP BY snapshot_date
"""

EXACT_DISTINCT_BORROWERS = f"""
WITH loans AS ({SILVER_LOANS})
SELECT snapshot_date, count(*) AS n_rows, count(DISTINCT customer_id) AS borrowers,
    count(DISTINCT customer_id) FILTER (dpd >= 30) AS delinquent_borrowers,
    (
        SELECT count(DISTINCT customer_id) FROM loans earlier
        WHERE earlier.snapshot_date <= loans.snapshot_date
    ) AS borrowers_to_date
FROM loans GROUP BY snapshot_date
"""
