"""Reports on the stored tables of a datamart."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditmart.dates import add_months, month_starts
from creditmart.ml import evaluation
from creditmart.operators import customers, drift, labels, portfolio, profiling
from creditmart.operators.cleaning import (
    feature_columns,
    filter_month_starts,
    filter_snapshot_dates,
)
from creditmart.operators.labels import DEFAULT_LABEL_DEFINITION, LabelDefinition
from creditmart.operators.loans import filter_matured_loans
from creditmart.schemas import DOUBLE
from creditmart.sources.datamart import Datamart

# A loan has matured if it originated at least this many months before the last reporting month.
MONTHS_TO_MATURE = 12


@dataclass(frozen=True)
class Reports:
    """Datamart reports, one per public method. Reports on dated tables cover the month range."""

    mart: Datamart
    start: date
    end: date
    model_name: str | None = None
    baseline: tuple[date, date] | None = None
    definition: LabelDefinition = DEFAULT_LABEL_DEFINITION

    def __post_init__(self) -> None:
        if not self._months():
            raise ValueError(f"there is no month from {self.start} to {self.end}")

    def bad_rate_by_mob(self) -> DataFrame:
        """Return the bad rate of matured loans by month on book."""
        matured_df = filter_matured_loans(
            self._loans(), add_months(self._months()[-1], 1 - MONTHS_TO_MATURE)
        )
        return labels.bad_rates(matured_df, ["mob"], self.definition.dpd).orderBy("mob")

    def vintage_curves(self) -> DataFrame:
        """Return bad-rate curves by origination month."""
        return portfolio.vintage_curves(self._loans(), self.definition.dpd)

    def default_survival_curve(self) -> DataFrame:
        """Return the cumulative default rate by month on book, using all history up to ``end``."""
        return portfolio.default_survival_curve(
            self._loans_to_date(), self.definition.dpd
        )

    def default_recoveries(self) -> DataFrame:
        """Return monthly recoveries on defaulted loans, using all history up to ``end``."""
        return portfolio.default_recoveries(self._loans_to_date(), self.definition.dpd)

    def portfolio_delinquency(self) -> DataFrame:
        """Return loan counts and balances by month and days-past-due bucket."""
        return portfolio.portfolio_delinquency(self._loans())

    def roll_rates(self) -> DataFrame:
        """Return month-over-month transitions between days-past-due buckets."""
        return portfolio.roll_rates(self._loans(), self._months()[-1])

    def delinquency_projection(self) -> DataFrame:
        """Project the last reporting month's portfolio forward one year."""
        return portfolio.delinquency_projection(self._loans(), self._months()[-1])

    def top_risk_borrowers(self) -> DataFrame:
        """Return each month's riskiest performing borrowers by model score."""
        return portfolio.top_risk_borrowers(
            self._loans(), self._scores(), dpd=self.definition.dpd
        )

    def balance_at_risk(self) -> DataFrame:
        """Return the portion of performing balances that the model expects to default."""
        return portfolio.balance_at_risk(
            self._loans(), self._scores(), self.definition.dpd
        )

    def feature_histograms(self) -> DataFrame:
        """Return a histogram for each numeric gold feature."""
        return profiling.histogram(
            profiling.weighted_observations(*self._numeric_features())
        )

    def feature_density_curves(self) -> DataFrame:
        """Return a density curve for each numeric gold feature."""
        return profiling.density_curve(
            profiling.weighted_observations(*self._numeric_features())
        )

    def feature_quantiles(self) -> DataFrame:
        """Return exact percentiles for each numeric gold feature."""
        gold_df, columns = self._numeric_features()
        return profiling.quantiles(profiling.frequencies(gold_df, columns), columns)

    def occupation_counts(self) -> DataFrame:
        """Count gold feature rows by occupation."""
        return profiling.value_counts(self.mart.gold_features.read(), "occupation")

    def clickstream_correlations(self) -> DataFrame:
        """Return the correlation matrix of the clickstream means in the gold feature table."""
        gold_df = self.mart.gold_features.read()
        mean_columns = [
            name for name in feature_columns(gold_df) if name.endswith("_mean")
        ]
        return profiling.correlation_matrix(gold_df, mean_columns)

    def default_rate_by_segment(self) -> DataFrame:
        """Return default rates by customer segment."""
        return customers.default_rate_by_segment(
            self._labels(), self.mart.gold_features.read()
        )

    def monthly_model_performance(self) -> DataFrame:
        """Return monthly AUC and KS for all models with stored predictions."""
        predictions_df = filter_snapshot_dates(
            self.mart.predictions.read(), self._months()
        )
        return evaluation.monthly_performance(
            evaluation.match_predictions(self._labels(), predictions_df)
        )

    def score_deciles(self) -> DataFrame:
        """Return the model's predicted and observed default rates by score decile."""
        matched_df = evaluation.match_predictions(self._labels(), self._scores())
        return evaluation.score_deciles(matched_df)

    def score_drift(self) -> DataFrame:
        """Measure the model's score drift relative to the baseline period."""
        if not self.baseline:
            raise ValueError(
                "this report needs a baseline, usually the model's training period"
            )
        return drift.score_drift(self._scores(), *self.baseline)

    def _months(self) -> list[date]:
        return month_starts(self.start, self.end)

    def _loans(self) -> DataFrame:
        return self.mart.silver_loans.read(snapshot_date=self._months())

    def _loans_to_date(self) -> DataFrame:
        return filter_month_starts(self.mart.silver_loans.read()).filter(
            F.col("snapshot_date") <= self.end
        )

    def _labels(self) -> DataFrame:
        return self.mart.labels.read(
            label_def=[self.definition.name], snapshot_date=self._months()
        )

    def _scores(self) -> DataFrame:
        if not self.model_name:
            raise ValueError("this report needs the name of a model")
        partitions = {"model_name": [self.model_name], "snapshot_date": self._months()}
        return self.mart.predictions.read(**partitions)

    def _numeric_features(self) -> tuple[DataFrame, list[str]]:
        gold_df = self.mart.gold_features.read()
        return gold_df, [
            field.name for field in gold_df.schema if field.dataType == DOUBLE
        ]


REPORTS = {
    name: report
    for name, report in vars(Reports).items()
    if callable(report) and not name.startswith("_")
}
