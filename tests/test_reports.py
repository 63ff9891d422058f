"""Tests that reports on a persisted datamart match reference SQL run on the raw inputs."""

import pytest
from pyspark.sql import functions as F

from creditmart.jobs.features import build_feature_store
from creditmart.jobs.labels import run_layers
from creditmart.jobs.reports import REPORTS, Reports
from creditmart.jobs.scoring import score_dates
from creditmart.plans.labels_sql import LOAN_HISTORIES, SILVER_LOANS
from creditmart.plans.monitoring import BASELINE
from creditmart.plans.profiling import PROFILED
from creditmart.plans.standard import END, MODEL_NAME, MONTHS, START
from tests.support import SQL_BY_PLAN, assert_matches_sql


@pytest.fixture(scope="module")
def reports(messy):
    mart = messy.new_mart()
    run_layers(messy.loans(), mart, MONTHS)
    build_feature_store(messy, mart, START, END)
    score_dates(messy.clickstream(), messy.model_bank(), mart, MONTHS)
    return Reports(mart, START, END, MODEL_NAME, BASELINE)


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql(reports, messy_dir, name):
    result = REPORTS[name](reports)
    sql = SQL_BY_PLAN[name]
    # The datamart's loan history contains only the snapshots in MONTHS.
    sql = sql.replace(LOAN_HISTORIES, SILVER_LOANS)
    if "feature" in result.columns:
        # Reports cover all numeric features, but the reference SQL covers only the profiled ones.
        result = result.filter(F.col("feature").isin(*PROFILED))
        sql = f"SELECT * FROM ({sql}) WHERE feature IN {PROFILED}"
    assert_matches_sql(result, sql, messy_dir)


def test_reports_reject_missing_or_invalid_parameters(mart):
    with pytest.raises(ValueError, match="no month"):
        Reports(mart, END, START)
    with pytest.raises(ValueError, match="name of a model"):
        Reports(mart, START, END).score_deciles()
    with pytest.raises(ValueError, match="needs a baseline"):
        Reports(mart, START, END, MODEL_NAME).score_drift()
