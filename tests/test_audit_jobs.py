"""Lineage, gaps and missing pages against reference SQL, and the cases that decide ties."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from lexiforge.operators.asof import latest_before
from lexiforge.plans import audit_jobs, model_jobs
from tests.compare import assert_same

CASES = {
    "discovery_gaps": (audit_jobs.discovery_gaps, audit_jobs.DISCOVERY_GAPS_SQL),
    "pages_to_fetch": (audit_jobs.pages_to_fetch, audit_jobs.PAGES_TO_FETCH_SQL),
    "stage_lineage": (audit_jobs.stage_lineage, audit_jobs.STAGE_LINEAGE_SQL),
}


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_root, name, folder):
    job, sql = CASES[name]
    assert_same(job(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", sql)


def test_lineage_has_every_published_word_with_its_label(spark, data_root):
    key = ["language", "scrap_url", "file_name", "staged_date", "translation", "word", "category", "difficulty"]
    traced = audit_jobs.stage_lineage(spark, f"{data_root}/sf0.001").select(*key)
    published = model_jobs.grade_vocabulary(spark, f"{data_root}/sf0.001").select(*key)
    assert traced.count() == published.count() and traced.exceptAll(published).isEmpty()


def test_latest_state_is_not_later_than_its_event(spark):
    def day(n):
        return datetime(2026, 1, n)

    states = spark.createDataFrame([("a", day(2), 7), ("a", day(2), 9), ("a", day(2), 9), ("a", day(5), 1), ("b", day(1), 3)], "key string, at timestamp, id long")
    events = spark.createDataFrame([("a", day(n)) for n in (1, 2, 2, 4, 5, 6)] + [("b", day(3)), ("c", day(3))], "key string, at timestamp")
    found = {(r.key, r["at"].day): r._value for r in latest_before(events, states, ["key"], "at", F.col("id")).collect()}
    assert found == {("a", 1): None, ("a", 2): 9, ("a", 4): 9, ("a", 5): 1, ("a", 6): 1, ("b", 3): 3, ("c", 3): None}
