"""Feature standardisation.

MLlib's ``StandardScaler`` uses the sample standard deviation and cannot skip missing values, so the
statistics are computed with plain aggregates instead.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from creditmart.functions.sql_text import double, number, quoted
from creditmart.operators.profiling import weighted_observations, collect_summary_stats
from creditmart.schemas import SCALER
from creditmart.session import create_small_df


class FeatureScale(NamedTuple):
    """Scaling statistics for one feature, fitted on its ``n`` non-missing values."""

    feature: str
    n: int
    mean: float | None
    scale: float


def standardise_sql(feature: str, mean: float | None, scale: float) -> str:
    """Build a SQL expression that standardises a feature, yielding null for missing values."""
    return f"({number(feature)} - {double(mean)}) / {double(scale)}"


@dataclass(frozen=True)
class Scaler:
    """A standard scaler using the mean and population standard deviation of each feature."""

    scales: tuple[FeatureScale, ...]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> "Scaler":
        """Fit the scaler on ``df`` in one pass. Constant or all-missing features get a scale of 1."""
        if not features:
            raise ValueError("there are no features to scale")
        stats_row = df.selectExpr(
            *[
                f"struct(count({x}), avg({x}), if(min({x}) < max({x}), stddev_pop({x}), 1D))"
                for x in map(number, features)
            ]
        ).first()
        return cls(
            tuple(
                FeatureScale(name, *stats) for name, stats in zip(features, stats_row)
            )
        )

    @classmethod
    def fit_weighted(cls, df: DataFrame, features: Sequence[str]) -> "Scaler":
        """Fit the scaler as :meth:`fit` does, but using row weights."""
        scales = {name: FeatureScale(name, 0, None, 1.0) for name in features}
        for row in collect_summary_stats(weighted_observations(df, features)):
            scale = (
                math.sqrt(row.spread / row.size) if row.least < row.greatest else 1.0
            )
            scales[row.feature] = FeatureScale(row.feature, row.size, row.mean, scale)
        return cls(tuple(scales.values()))

    @property
    def features(self) -> list[str]:
        """The feature names, in the order they were fitted."""
        return [scale.feature for scale in self.scales]

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each feature with its standardised value. Missing values stay missing."""
        scaled_exprs = {
            s.feature: standardise_sql(s.feature, s.mean, s.scale) for s in self.scales
        }
        return df.selectExpr(
            *[
                f"{scaled_exprs.get(name, quoted(name))} AS {quoted(name)}"
                for name in df.columns
            ]
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the statistics as a DataFrame with one row per feature."""
        return create_small_df(spark, self.scales, SCALER)
