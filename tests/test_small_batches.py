"""Pages and saved lists reach Python a few at a time, however many a task reads."""

import os

from pyspark.sql import functions as F

from lexiforge.functions.html import links_column, pairs_column
from lexiforge.plans.ledger_jobs import parsed_url_lists
from lexiforge.sources.tables import load
from tests.compare import plan


def test_pages_are_not_parsed_in_large_batches(spark):
    page = "<table><tr><td align=LEFT>chat<td>Katze</table><ol><li><a href=x>x</a></ol>"
    pages = spark.range(3).select(F.lit(page).alias("html"))
    for column in (pairs_column, links_column):
        assert "ArrowEvalPython" not in plan(pages.select(column(F.col("html"))))
    row = pages.select(pairs_column(F.col("html")).alias("p"), links_column(F.col("html")).alias("l")).first()
    assert row.p.pairs == [("chat", "Katze")] and row.l.links == ["x"]


def test_saved_lists_are_read_once_and_in_small_batches(spark, tmp_path):
    bodies = [(1, '[{"scrap_url": "a"}, 5, {"scrap_url": "b"}]'), (2, "[{'scrap_url': 'c'}]"), (3, "[]"), (4, "{"), (5, None)]
    path = os.path.join(tmp_path, "lists")
    spark.createDataFrame(bodies, "file_id long, body string").selectExpr(
        "file_id", "'de' as language", "timestamp'2026-01-01' as saved_at", "body").write.parquet(path)
    parsed = parsed_url_lists(spark.read.parquet(path))
    assert plan(parsed).count("BatchEvalPython") == 1 and "ArrowEvalPython" not in plan(parsed)
    assert sorted(parsed.select("file_id", "pos", "scrap_url", "corrupt").collect(), key=lambda r: (r.file_id, r.pos or 0)) == [
        (1, 0, "a", False), (1, 2, "b", False), (2, 0, "c", False), (4, None, None, True), (5, None, None, True)]


def test_each_page_and_saved_list_reaches_python_alone(spark, tmp_path):
    setting = "spark.sql.execution.python.udf.maxRecordsPerBatch"
    spark.conf.unset(setting)
    path = os.path.join(tmp_path, "pages.parquet")
    spark.range(3).selectExpr("'<table><tr><td align=LEFT>chat<td>Katze</table>' as html").write.parquet(path)
    pages = load(spark, str(tmp_path), "pages")
    sent = F.udf(lambda html: os.environ["PYTHON_UDF_BATCH_SIZE"], useArrow=False)
    assert spark.conf.get(setting) == "1"
    assert [tuple(r) for r in pages.select(sent("html"), pairs_column(F.col("html"))["pairs"][0]["word"]).collect()] == [("1", "Katze")] * 3
