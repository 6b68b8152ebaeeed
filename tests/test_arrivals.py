"""Pages and jobs that arrive in any order end as published words."""

from datetime import datetime

from lexiforge.schemas import DEFAULT_HOST, LEDGER_SCHEMA, MODEL_COLUMNS, SNAPSHOT_SCHEMA, WAITING_SCRAPING
from lexiforge.sources.zones import read_latest
from lexiforge.streaming import jobs as S

URL = f"https://{DEFAULT_HOST}/mots-"


def page(*pairs):
    return "<table>" + "".join(f'<tr><td align="LEFT">{a}</td><td align="LEFT">{b}</td></tr>' for a, b in pairs) + "</table>"


def test_late_jobs_and_new_pages(spark, tmp_path):
    languages = spark.createDataFrame([("de", "https://i.example/")], "language string, crawling_url string")
    lexicon = spark.createDataFrame([("de", "hund", 0.5)], "language string, token string, frequency double")
    model = spark.createDataFrame([("de", i, float(i), float(i), 0.5, 1.0, 4.0, 1.0) for i in range(3)], MODEL_COLUMNS)
    out, landing = str(tmp_path / "out"), str(tmp_path / "landing")

    def run(snapshots, urls):
        rows = [(i, URL + name, 200, datetime(2026, 1, i), html) for i, name, html in snapshots]
        spark.createDataFrame(rows, SNAPSHOT_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        S.start_page_stream(spark, landing, out, str(tmp_path / "checkpoint")).awaitTermination()
        queue = spark.createDataFrame([(i, "de", URL + u, WAITING_SCRAPING, None, None) for i, u in enumerate(urls)], LEDGER_SCHEMA)
        words = S.process_arrivals(spark, queue, languages, lexicon, model, out)
        states = {r.scrap_url[len(URL):]: r.status for r in read_latest(spark, f"{out}/ledger").collect()}
        return sorted((r.scrap_url[len(URL):], r.translation, r.word) for r in words.collect()), states

    first = [(1, "a", page(("chien", "Hund"))), (2, "b", page(("chat", "Katze")))]
    assert run(first, ["a", "c"]) == ([("a", "chien", "Hund")], {"a": "FINISHED", "c": WAITING_SCRAPING})
    both = [("a", "chien", "Hund"), ("b", "chat", "Katze")]
    finished = {"a": "FINISHED", "b": "FINISHED", "c": WAITING_SCRAPING}
    assert run([], ["a", "b", "c"]) == (both, finished)  # b was queued after its page came
    assert run([], ["a", "b", "c"]) == (both, finished)
    assert run([(3, "a", page(("lapin", "Hase")))], []) == ([("a", "lapin", "Hase"), both[1]], finished)
    assert run([(4, "a", "<p>no table</p>")], []) == ([both[1]], finished)
