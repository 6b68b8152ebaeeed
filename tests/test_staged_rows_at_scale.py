"""Steps over all staged rows: how they deal the rows out decides how much a task must hold."""

import re
from datetime import date, datetime
from pathlib import Path

from lexiforge.operators import ledger as L
from lexiforge.operators import vocabulary as voc
from lexiforge.plans import audit_jobs
from lexiforge.schemas import RAW_SCHEMA
from lexiforge.sources.csv_zone import write_raw_csv
from lexiforge.streaming.jobs import _enriched_batch
from tests.compare import plan


def staged(spark, n=40):
    rows = [("de", f"u{i % 2}", f"f{i % 2}", date(2026, 1, 1 + i % 2), datetime(2026, 1, 1), i, f"t{i % 5}", f"w{i % 5}", "c") for i in range(n)]
    return spark.createDataFrame(rows, RAW_SCHEMA).repartition(4)


def before_first_exchange(df) -> str:
    """The steps of the tasks that read the staged rows."""
    return plan(df).rsplit("REPARTITION_BY_COL", 1)[-1]


def test_rows_are_dealt_out_before_repeats_collapse(spark):
    collapsed = voc.collapse_repeats(staged(spark))
    assert "REPARTITION_BY_COL" in plan(collapsed) and "Aggregate" not in before_first_exchange(collapsed)
    assert {r.n_rows for r in collapsed.collect()} == {4} and collapsed.count() == 10


def test_arriving_rows_are_dealt_out_before_repeats_collapse(spark):
    lexicon = spark.createDataFrame([("de", "w1", 0.5)], "language string, token string, frequency double")
    enriched = _enriched_batch(staged(spark), lexicon)
    assert "REPARTITION_BY_COL" in plan(enriched) and enriched.count() == 10


def test_outcomes_are_folded_by_hashing_before_any_sort(spark):
    jobs = spark.createDataFrame([(1, "de", "u0", "WAIT", None, None), (2, "de", "u1", "DONE", "x", "y")],
                                 "job_id long, language string, scrap_url string, status string, file_name string, created_date string")
    advanced = L.advance(jobs, staged(spark).select("language", "scrap_url", "file_name", "staged_date"), "WAIT", "NEXT")
    aggregates = [line for line in plan(advanced).splitlines() if "Aggregate(" in line]
    assert "HashAggregate" in aggregates[-1]
    assert sorted(advanced.collect()) == [(1, "de", "u0", "NEXT", "f0", "2026-01-01"), (2, "de", "u1", "DONE", "x", "y")]


def test_each_csv_folder_gets_its_rows_in_one_file(spark, tmp_path):
    languages = spark.createDataFrame([("de", "german", "french")], "language string, base_name_col string, trans_name_col string")
    write_raw_csv(staged(spark), languages, str(tmp_path))
    files = [p.parent for p in Path(tmp_path).rglob("*.csv")]
    assert len(files) == len(set(files)) == 2


def test_lineage_does_not_deal_words_out_by_their_whole_key(spark, data_root):
    steps = re.sub(r"#\d+L?", "", plan(audit_jobs.stage_lineage(spark, f"{data_root}/sf0.001")))
    assert "hashpartitioning(language, word, translation," in steps
    assert "hashpartitioning(language, scrap_url, file_name, staged_date," not in steps
