"""DuckDB reference queries for the profiling plans."""

from creditmart.plans.features_sql import GOLD_FEATURES
from creditmart.plans.labels_sql import GOLD_LABELS
from creditmart.plans.profiling import CLICKSTREAM_MEANS, PROFILED


def unpivot_sql(source_sql: str, columns: list[str]) -> str:
    """Build SQL that unpivots ``columns`` into ``feature`` and ``v``, dropping nulls and NaNs."""
    return f"""
    SELECT * FROM (
        SELECT unnest({columns}) AS feature, unnest([{", ".join(columns)}]) AS v FROM ({source_sql})
    ) WHERE NOT isnan(v)"""


def histograms_sql(values_sql: str) -> str:
    """Build SQL for 30 equal-width histogram bins per feature from :func:`unpivot_sql` rows."""
    return f"""
    WITH cells AS ({values_sql}), bounds AS (
        SELECT feature, min(v) - 0.5 * (min(v) = max(v))::INT AS a,
            max(v) + 0.5 * (min(v) = max(v))::INT AS b
        FROM cells GROUP BY feature
    ), binned AS (
        SELECT feature, v, least(floor((30 * (v - a)) / (b - a)), 29) AS place
        FROM cells JOIN bounds USING (feature)
    )
    SELECT feature, place::INT AS bin, a + (place * (b - a)) / 30 AS lo,
        CASE WHEN place = 29 THEN b ELSE a + ((place + 1) * (b - a)) / 30 END AS hi, count(v) AS n
    FROM (SELECT *, unnest(range(30)) AS place FROM bounds) LEFT JOIN binned USING (feature, place)
    GROUP BY feature, place, a, b"""


def quantiles_sql(values_sql: str, columns: list[str]) -> str:
    """Build SQL for five exact percentiles per feature from :func:`unpivot_sql` rows."""
    return f"""
    SELECT feature, unnest([1, 25, 50, 75, 99]) AS pct, n, unnest(found) AS quantile
    FROM (
        SELECT feature, count(v) AS n, quantile_cont(v, [0.01, 0.25, 0.5, 0.75, 0.99]) AS found
        FROM (SELECT unnest({columns}) AS feature) LEFT JOIN ({values_sql}) USING (feature)
        GROUP BY feature
    )"""


def density_curves_sql(values_sql: str) -> str:
    """Build SQL for a 200-point Gaussian KDE per feature from :func:`unpivot_sql` rows."""
    return f"""
    WITH cells AS ({values_sql}), grid AS (
        SELECT *, a + (point_no * (b - a)) / 199 AS x FROM (
            SELECT *, unnest(range(200))::INT AS point_no FROM (
                SELECT feature, count(*) AS n, min(v) AS a, max(v) AS b,
                    stddev_samp(v) * pow(n, -0.2) AS h
                FROM cells GROUP BY feature HAVING a < b
            )
        )
    )
    SELECT feature, point_no, x, CASE WHEN raw < 1e-30 THEN 0 ELSE raw END AS density,
        density * n * (b - a) / 30 AS scaled
    FROM (
        SELECT feature, point_no, x, n, a, b,
            avg(exp(-pow((x - v) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS raw
        FROM grid JOIN cells USING (feature) GROUP BY ALL
    )"""


def correlations_sql(source_sql: str, columns: list[str]) -> str:
    """Build SQL for the Pearson correlation of every ordered column pair, over complete rows."""
    complete_filter = " AND ".join(f"NOT isnan({name})" for name in columns)
    return f"""
    WITH complete AS (SELECT [{", ".join(columns)}] AS v FROM ({source_sql}) WHERE {complete_filter})
    SELECT {columns}[i] AS feature_a, {columns}[j] AS feature_b, count(v) AS n,
        CASE WHEN min(v[i]) < max(v[i]) AND min(v[j]) < max(v[j])
            THEN corr(v[i], v[j]) END AS correlation
    FROM (
        SELECT i, unnest(generate_series(1, {len(columns)})) AS j
        FROM generate_series(1, {len(columns)}) t(i)
    ) LEFT JOIN complete ON true
    GROUP BY i, j"""


_PROFILED_CELLS = unpivot_sql(GOLD_FEATURES, list(PROFILED))

_INCOME_CUTOFF = f"SELECT quantile_cont(annual_income, 0.99) FROM ({GOLD_FEATURES})"

_TRIMMED_INCOMES = f"""
SELECT 'annual_income_trimmed' AS feature, annual_income AS v
FROM ({GOLD_FEATURES}) WHERE annual_income <= ({_INCOME_CUTOFF})
"""

FEATURE_HISTOGRAMS = histograms_sql(_PROFILED_CELLS)

FEATURE_DENSITY_CURVES = density_curves_sql(
    f"{_PROFILED_CELLS} UNION ALL SELECT feature, v FROM ({_TRIMMED_INCOMES})"
)

FEATURE_QUANTILES = quantiles_sql(_PROFILED_CELLS, list(PROFILED))

INCOME_TRIMMED_HISTOGRAM = f"""
SELECT bin, lo, hi, n, ({_INCOME_CUTOFF}) AS cutoff
FROM ({histograms_sql(_TRIMMED_INCOMES)})
"""

OCCUPATION_COUNTS = f"""
SELECT occupation, count(*) AS n, row_number() OVER (ORDER BY n DESC, occupation)::INT AS place
FROM ({GOLD_FEATURES}) GROUP BY occupation
"""

CLICKSTREAM_CORRELATIONS = correlations_sql(GOLD_FEATURES, list(CLICKSTREAM_MEANS))

DEFAULT_RATE_BY_SEGMENT = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS dimension, {name} AS segment, count(*) AS n_labels,
        sum(label)::BIGINT AS n_defaults, avg(label) AS default_rate
    FROM ({GOLD_LABELS})
    LEFT JOIN (SELECT DISTINCT customer_id, {name} FROM ({GOLD_FEATURES})) USING (customer_id)
    GROUP BY {name}"""
    for name in (
        "occupation",
        "credit_mix",
        "payment_behaviour",
        "payment_of_min_amount",
    )
)
