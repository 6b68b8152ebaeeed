"""Each stage of the pipeline leaves the ledger in a state that the next run can go on from."""

import os

import pytest
from pyspark.sql import functions as F

from lexiforge.plans import page_jobs, pipeline, vocabulary_jobs
from lexiforge.schemas import LEDGER_SCHEMA, WAITING_AI_PROCESSING, WAITING_PROCESSING


def test_run_ends_every_job_it_scraped(spark, sf001):
    rows = {(r.stage, r.status): (r.n_before, r.n_after) for r in pipeline.vocabulary_end_to_end_report(spark, sf001).collect()}
    passed = rows["scrape", WAITING_PROCESSING][1] - rows["scrape", WAITING_PROCESSING][0]
    assert passed > 0
    assert rows["enrich", WAITING_PROCESSING] == (rows["scrape", WAITING_PROCESSING][1], rows["scrape", WAITING_PROCESSING][0])
    assert rows["grade", "FINISHED"][1] - rows["grade", "FINISHED"][0] == passed
    assert rows["grade", WAITING_AI_PROCESSING][1] == rows["scrape", WAITING_AI_PROCESSING][0]


def test_no_waiting_job_gives_no_rows(spark, sf001, tmp_path):
    for name in ("lang_config", "page_snapshots"):
        os.symlink(f"{sf001}/{name}.parquet", tmp_path / f"{name}.parquet")
    spark.createDataFrame([], LEDGER_SCHEMA).write.parquet(str(tmp_path / "crawl_jobs.parquet"))
    assert page_jobs.scrape_vocabulary(spark, str(tmp_path)).count() == 0


def test_enrichment_writes_its_zone_and_moves_its_jobs(spark, sf001, tmp_path):
    written = vocabulary_jobs.enrich_vocabulary(spark, sf001, str(tmp_path))
    assert spark.read.parquet(str(tmp_path / "pre-processed")).count() == written.count()
    before = spark.read.parquet(f"{sf001}/crawl_jobs.parquet").where(F.col("status") == WAITING_PROCESSING)
    after = spark.read.parquet(str(tmp_path / "ledger/version=1")).where(F.col("status") == WAITING_PROCESSING)
    left = before.join(written.select("file_name").distinct(), "file_name", "left_anti").count()
    assert after.count() == left < before.count()


@pytest.mark.parametrize("languages", [["de", "en"]])
def test_languages_that_share_an_index_page_each_get_its_links_once(spark, languages):
    config = spark.createDataFrame([(x, "http://i/") for x in languages], "language string, crawling_url string")
    pages = spark.createDataFrame([(1, "http://i/", 200, "<ol><li><a href=a>a</a><li><a href=b>b</a></ol>")],
                                  "snapshot_id long, url string, http_status int, html string").withColumn("fetched_at", F.current_timestamp())
    ledger, _ = page_jobs.discover(spark.createDataFrame([], LEDGER_SCHEMA), config, pages)
    assert sorted((r.language, r.scrap_url) for r in ledger.collect()) == [(x, u) for x in languages for u in "ab"]
