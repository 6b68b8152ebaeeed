"""Jobs that finish, revive or repeat lists, against plain Python over the same tables."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from lexiforge.functions.html import extract_pairs
from lexiforge.plans import ledger_jobs, recovery_jobs, vocabulary_jobs
from lexiforge.plans.model_jobs import read_words
from lexiforge.schemas import LEDGER_COLUMNS, LEDGER_SCHEMA, RAW_SCHEMA
from lexiforge.sources.zones import read_latest


def table(spark, folder, name):
    return [r.asDict() for r in spark.read.parquet(f"{folder}/{name}.parquet").collect()]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_waiting_jobs_end_as_their_files_say(spark, data_root, tmp_path, folder):
    folder, out = f"{data_root}/{folder}", str(tmp_path)
    rows = {r.job_id: r for r in recovery_jobs.finish_waiting_jobs(spark, folder, out_dir=out).collect()}
    waiting = {j["job_id"]: j for j in table(spark, folder, "crawl_jobs") if j["status"] in ("WAITING FOR PROCESSING", "WAITING FOR AI PROCESSING")}
    files = {(r["language"], r["scrap_url"], r["file_name"]) for r in table(spark, folder, "raw_vocab")}
    words = {}
    for r in vocabulary_jobs.enrich_vocabulary(spark, folder).groupBy("language", "scrap_url", "file_name").count().collect():
        words[tuple(r)[:3]] = r[3]
    assert rows.keys() == waiting.keys()
    for i, job in waiting.items():
        key = (job["language"], job["scrap_url"], job["file_name"])
        reason = "language_not_found" if job["language"] not in ("de", "en") else None if key in files else "file_not_found"
        error = "ERROR WHILE AI PROCESSING" if " AI " in job["status"] else "ERROR WHILE PROCESSING"
        assert (rows[i].reason, rows[i].status) == (reason, error if reason else "FINISHED")
        assert rows[i].n_words == (0 if reason else words.get(key, 0)) == rows[i].n_easy + rows[i].n_medium + rows[i].n_hard
    ledger = {r.job_id: r.status for r in read_latest(spark, f"{out}/ledger").collect()}
    assert all(ledger[i] == r.status for i, r in rows.items()) and len(ledger) == spark.read.parquet(f"{folder}/crawl_jobs.parquet").count()
    assert read_words(spark, f"{out}/words").count() == spark.read.parquet(f"{out}/post-processed").count() > 0


def test_each_stage_has_its_error_state_and_a_missing_model_is_fitted(spark, data_root, tmp_path):
    """A made-up ledger: every stage fails once, one job is of another date, one language has no model."""
    jobs = [(1, "de", "u1", "WAITING FOR PROCESSING", "f1", "2026-01-01"), (2, "de", "u2", "WAITING FOR PROCESSING", None, "2026-01-01"),
            (3, "xx", "u1", "WAITING FOR AI PROCESSING", "f1", "2026-01-01"), (4, "de", "u1", "WAITING FOR AI PROCESSING", "f1", "2026-01-02"),
            (5, "de", "u1", "WAITING FOR SCRAPING", None, None)]
    at = datetime(2026, 1, 1)
    raw = [("de", "u1", "f1", at.date(), at, i, f"mot{i}", "wort" * (i % 9 + 1), "c") for i in range(30)] + [("de", "u1", "f1", at.date(), at, 30, "", "leer", "c")]
    for name in ("lang_config", "lexicon"):
        os.symlink(f"{data_root}/sf0.001/{name}.parquet", tmp_path / f"{name}.parquet")
    spark.createDataFrame(jobs, LEDGER_SCHEMA).write.parquet(str(tmp_path / "crawl_jobs.parquet"))
    spark.createDataFrame(raw, RAW_SCHEMA).write.parquet(str(tmp_path / "raw_vocab.parquet"))
    spark.read.parquet(f"{data_root}/sf0.001/difficulty_model.parquet").where("language = 'en'").write.parquet(str(tmp_path / "difficulty_model.parquet"))
    out = str(tmp_path / "out")
    rows = {r.job_id: r for r in recovery_jobs.finish_waiting_jobs(spark, str(tmp_path), "2026-01-01", out).collect()}
    assert {i: (r.status, r.reason, r.n_words) for i, r in rows.items()} == {
        1: ("FINISHED", None, 30), 2: ("ERROR WHILE PROCESSING", "file_not_found", 0), 3: ("ERROR WHILE AI PROCESSING", "language_not_found", 0)}
    assert rows[1].n_easy + rows[1].n_medium + rows[1].n_hard == 30
    assert {r.job_id: r.status for r in read_latest(spark, f"{out}/ledger").collect()}[4] == "WAITING FOR AI PROCESSING"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_failed_jobs_go_back_to_their_stage(spark, data_root, tmp_path, folder):
    folder = f"{data_root}/{folder}"
    rows = {r.job_id: r for r in recovery_jobs.recover_failed_jobs(spark, folder, out_dir=str(tmp_path / "first")).collect()}
    jobs = table(spark, folder, "crawl_jobs")
    failed = {j["job_id"]: j for j in jobs if j["status"].startswith("ERROR")}
    files = {(r["language"], r["scrap_url"], r["file_name"]) for r in table(spark, folder, "raw_vocab")}
    assert rows.keys() == failed.keys()
    for i, job in failed.items():
        if job["status"] != "ERROR WHILE SCRAPING":
            found = (job["language"], job["scrap_url"], job["file_name"]) in files
            reason = "language_not_found" if job["language"] not in ("de", "en") else None if found else "file_not_found"
            assert rows[i].reason == reason
        assert rows[i].status == (job["status"] if rows[i].reason else job["status"].replace("ERROR WHILE", "WAITING FOR"))
    # As waiting jobs, those that still fail would be rejected for the same reason.
    waiting = spark.createDataFrame([{**j, "status": "WAITING FOR SCRAPING"} for j in failed.values() if j["status"] == "ERROR WHILE SCRAPING"], LEDGER_SCHEMA)
    for name in ("lang_config", "page_snapshots", "raw_vocab"):
        os.symlink(f"{folder}/{name}.parquet", tmp_path / f"{name}.parquet")
    waiting.write.parquet(str(tmp_path / "crawl_jobs.parquet"))
    assert {r.job_id: r.reason for r in ledger_jobs.validate_scrape_jobs(spark, str(tmp_path)).collect()} == {
        i: rows[i].reason for i, j in failed.items() if j["status"] == "ERROR WHILE SCRAPING"}
    # A second run on the new ledger leaves only those that still fail.
    read_latest(spark, str(tmp_path / "first/ledger")).select(*LEDGER_COLUMNS).write.mode("overwrite").parquet(str(tmp_path / "crawl_jobs.parquet"))
    again = recovery_jobs.recover_failed_jobs(spark, str(tmp_path)).collect()
    assert {r.job_id for r in again} == {i for i, r in rows.items() if r.reason}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_changed_lists_wait_again(spark, data_root, tmp_path, folder):
    folder = f"{data_root}/{folder}"
    raw, pages = {}, {}
    for r in table(spark, folder, "raw_vocab"):
        raw.setdefault((r["language"], r["scrap_url"]), []).append(r)
    for p in table(spark, folder, "page_snapshots"):
        if p["http_status"] == 200:
            pages[p["url"]] = max(pages.get(p["url"], (datetime(1, 1, 1), 0, "")), (p["fetched_at"], p["snapshot_id"], p["html"] or ""))
    expected = {}
    for j in table(spark, folder, "crawl_jobs"):
        staged, page = raw.get((j["language"], j["scrap_url"])), pages.get(j["scrap_url"])
        if j["status"] != "FINISHED" or not staged or not page or page[0] <= (last := max(r["staged_at"] for r in staged)):
            continue
        before = {(r["translation"], r["word"]) for r in staged if r["staged_at"] == last and r["translation"] and r["word"]}
        now = {p for p in extract_pairs(page[2])[0] if all(p)}
        if before != now:
            expected[j["job_id"]] = (page[1], len(now - before), len(before - now))
    rows = recovery_jobs.requeue_changed_lists(spark, folder, str(tmp_path)).collect()
    assert {r.job_id: (r.snapshot_id, r.n_added, r.n_removed) for r in rows} == expected and expected
    ledger = read_latest(spark, f"{tmp_path}/ledger")
    assert ledger.where(F.col("job_id").isin(list(expected)) & (F.col("status") == "WAITING FOR SCRAPING")).count() == len(expected)
