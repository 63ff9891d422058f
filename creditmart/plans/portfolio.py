"""Loan portfolio reports over the standard months, or the full history for first defaults."""

from pyspark.sql import DataFrame, SparkSession

from creditmart.operators import portfolio
from creditmart.plans.standard import END, StandardInputs


def _loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return StandardInputs(spark, data_dir).silver_loans()


def vintage_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bad-rate curves by loan origination month."""
    return portfolio.vintage_curves(_loans(spark, data_dir))


def default_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cumulative default rate by month on book, including right-censored loans."""
    return portfolio.default_survival_curve(
        StandardInputs(spark, data_dir).loan_histories()
    )


def default_recoveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative recoveries for each monthly cohort of newly defaulted loans."""
    return portfolio.default_recoveries(
        StandardInputs(spark, data_dir).loan_histories()
    )


def portfolio_delinquency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report loan counts and balances per month and days-past-due bucket."""
    return portfolio.portfolio_delinquency(_loans(spark, data_dir))


def roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month transition rates between days-past-due buckets."""
    return portfolio.roll_rates(_loans(spark, data_dir), END)


def delinquency_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the last month's portfolio twelve months ahead using the observed roll rates."""
    return portfolio.delinquency_projection(_loans(spark, data_dir), END)


def delinquency_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each spell of consecutive months in arrears and flag whether it was cured."""
    return portfolio.delinquency_spells(_loans(spark, data_dir))


def customer_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's monthly balance, arrears and worst delinquency."""
    return portfolio.customer_exposure(_loans(spark, data_dir))


def top_risk_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each month's 100 riskiest performing borrowers with an outstanding balance."""
    inputs = StandardInputs(spark, data_dir)
    return portfolio.top_risk_borrowers(inputs.silver_loans(), inputs.predictions())


def balance_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum performing balances per month, weighted by predicted probability of default."""
    inputs = StandardInputs(spark, data_dir)
    return portfolio.balance_at_risk(inputs.silver_loans(), inputs.predictions())


def approx_distinct_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active, delinquent and cumulative distinct borrower counts per month."""
    return portfolio.approx_distinct_borrowers(_loans(spark, data_dir))
