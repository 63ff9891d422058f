"""DuckDB SQL fragments shared by the other ``_sql`` modules.

The reference queries are kept as simple as possible, run against views named after the raw inputs,
and share no logic with the Spark code they validate.
"""

FEATURES = [f"fe_{i}" for i in range(1, 21)]
FEATURE_LIST = ", ".join(FEATURES)

LOAN_COLUMNS = """loan_id, customer_id, loan_start_date, tenure, installment_num,
    loan_amt, due_amt, paid_amt, overdue_amt, balance, snapshot_date"""
AMOUNT_COLUMNS = ["loan_amt", "due_amt", "paid_amt", "overdue_amt", "balance"]

IN_DATE_RANGE = "snapshot_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-01'"
IN_MONTHS = f"{IN_DATE_RANGE} AND day(snapshot_date) = 1"


def each(template: str, columns: list[str], separator: str = ", ") -> str:
    """Substitute each column name for ``{0}`` in a SQL template and join the results."""
    return separator.join(template.replace("{0}", column) for column in columns)


def number(expr: str) -> str:
    """Build SQL that parses a string as a finite double, returning null if invalid."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    parsed = f"TRY_CAST(trim({expr}) AS DOUBLE)"
    is_well_formed = f"regexp_full_match({expr}, '{pattern}')"
    return f"CASE WHEN {is_well_formed} AND isfinite({parsed}) THEN {parsed} END"


def parse_date_sql(expr: str) -> str:
    """Build SQL that parses a yyyy-MM-dd string as a date, returning null if invalid."""
    return f"""CASE WHEN regexp_full_match({expr}, ' *[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} *')
        AND trim({expr}) >= '0001' THEN TRY_CAST(trim({expr}) AS DATE) END"""


def round_half_even_sql(numerator: str, denominator: str, decimals: int) -> str:
    """Build SQL that rounds a ratio of integers to ``decimals`` places, half to even."""
    scale = 10**decimals
    return (
        f"round_even({scale} * ({numerator}) / nullif({denominator}, 0), 0) / {scale}"
    )


def build_ranking_metrics_sql(source_sql: str, by: str) -> str:
    """Build SQL for per-group ranking metrics of ``score``, with AUC from the positive rank sum."""
    return f"""
    SELECT {by}, n_positive, n_negative, mean_score, ks,
        twice_won / nullif(2 * n_positive * n_negative, 0) AS auc,
        (twice_won - n_positive * n_negative) / nullif(n_positive * n_negative, 0) AS advantage,
        {round_half_even_sql("twice_won - n_positive * n_negative", "n_positive * n_negative", 3)} AS gini
    FROM (
        SELECT {by}, avg(score) AS mean_score, max(gap) AS ks,
            count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (label = 0) AS n_negative,
            sum(twice_rank * label) - n_positive * (n_positive + 1) AS twice_won
        FROM (
            SELECT *, rank() OVER upto + count(*) OVER upto AS twice_rank,
                abs(sum(label) OVER upto / nullif(sum(label) OVER whole, 0)
                    - sum(1 - label) OVER upto / nullif(sum(1 - label) OVER whole, 0)) AS gap
            FROM ({source_sql})
            WINDOW whole AS (PARTITION BY {by}), upto AS (PARTITION BY {by} ORDER BY score)
        )
        GROUP BY {by}
    )"""
