"""Operators on small rows built here, against hand-computed or brute-force results."""

import math
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from lexiforge.operators import difficulty as D
from lexiforge.operators import ledger as L
from lexiforge.operators import vocabulary as voc
from lexiforge.operators.ranking import global_rank, top_k_per_group
from lexiforge.schemas import LEDGER_SCHEMA, RAW_SCHEMA
from lexiforge.sources.csv_zone import read_raw_csv, write_raw_csv
from lexiforge.sources.zones import read_latest, write_version

RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]


def raw_rows(spark, rows):
    full = [("de", "u", "f.csv", None, None, pos, t, w, c) for pos, t, w, c in rows]
    df = spark.createDataFrame(full, "language string, scrap_url string, file_name string, staged_date date, "
                                     "staged_at timestamp, pos int, translation string, word string, category string")
    return df.withColumn("staged_date", F.to_date(F.lit("2026-01-02")))


def test_frequency(spark):
    lexicon = spark.createDataFrame([("de", "der", 0.03), ("de", "garten", 0.0001)],
                                    "language string, token string, frequency double")
    words = spark.createDataFrame([("de", "Garten"), ("de", "der Garten"), ("de", "der Xyz"), ("de", "123"),
                                   ("de", "DER GARTEN")], "language string, word string")
    got = {r["word"]: r["frequency"] for r in voc.word_frequencies(words, lexicon).collect()}
    assert got == {"Garten": 0.0001, "der Garten": 0.0000997, "der Xyz": 0.0, "123": 0.0, "DER GARTEN": 0.0000997}


def test_cleaning(spark):
    raw = raw_rows(spark, [(0, "le a", "a", "c1"), (3, "le a", "a", "c1"), (1, "le a", "a", "c2"),
                           (2, "", "b", "c1"), (4, "x", None, "c1"), (5, "x", "null", "c1"), (6, " ", " ", "c1")])
    clean, quarantine = voc.clean_raw_rows(raw)
    got = sorted((r["word"], r["category"], r["pos"], r["n_rows"]) for r in clean.collect())
    assert got == [(" ", "c1", 6, 1), ("a", "c1", 0, 2), ("a", "c2", 1, 1), ("null", "c1", 5, 1)]
    assert sorted(r["missing_column"] for r in quarantine.collect()) == ["translation", "word"]
    strict, _ = voc.clean_raw_rows(raw, na_tokens=["null"])
    assert "null" not in [r["word"] for r in strict.collect()]


def ledger(spark, rows):
    return spark.createDataFrame(rows, LEDGER_SCHEMA)


JOBS = [(1, "de", "u1", "WAITING FOR SCRAPING", None, None), (2, "de", "u2", "ERROR WHILE SCRAPING", "f", None),
        (3, "en", "u3", "ERROR WHILE SCRAPING", None, None), (4, "en", "u1", "FINISHED", "g", "2026-01-01"),
        (5, None, "u5", "WAITING FOR SCRAPING", None, None)]


def test_update_delete_find(spark):
    jobs = ledger(spark, JOBS)
    updated = L.update(jobs, {"status": "ERROR WHILE SCRAPING"}, {"status": "WAITING FOR SCRAPING", "note": "x"})
    rows = {r["job_id"]: r for r in updated.collect()}
    assert rows[2]["status"] == rows[3]["status"] == "WAITING FOR SCRAPING" and rows[2]["note"] == "x"
    assert rows[1]["note"] is None and rows[4]["status"] == "FINISHED"
    first = {r["job_id"]: r["status"] for r in L.update(jobs, {"status": "ERROR WHILE SCRAPING"},
                                                        {"status": "X"}, first_only=True).collect()}
    assert first[2] == "X" and first[3] == "ERROR WHILE SCRAPING"
    none = L.update(jobs, {"status": "nothing"}, {"status": "X"}, first_only=True)
    assert none.where(F.col("status") == "X").count() == 0 and none.count() == 5
    assert sorted(r["job_id"] for r in L.delete(jobs, {"language": "de"}).collect()) == [3, 4, 5]
    assert [r["job_id"] for r in L.delete(jobs, {"language": None}).collect()] == [1, 2, 3, 4]
    assert L.delete(jobs, {}).count() == 0
    assert [r["job_id"] for r in L.find(jobs, {"language": None}, ["job_id"]).collect()] == [5]


def test_reseed_and_insert(spark):
    jobs = ledger(spark, JOBS)
    links = spark.createDataFrame([("de", "n1", 0), ("de", "n1", 1), ("de", "n2", 2)],
                                  "language string, scrap_url string, pos int")
    new = L.reseed(jobs, links).collect()
    de = [r for r in new if r["language"] == "de"]
    assert sorted(r["scrap_url"] for r in de) == ["n1", "n1", "n2"]
    assert len({r["job_id"] for r in new}) == len(new) == 6
    cands = spark.createDataFrame([("de", "u1"), ("de", "u9"), ("de", "u9")], "language string, scrap_url string")
    once = L.insert_missing(jobs, cands)
    assert once.count() == 6 and L.insert_missing(once, cands).count() == 6


def test_advance(spark):
    jobs = ledger(spark, JOBS)
    outcomes = spark.createDataFrame([("de", "u1", "a.csv", "2026-01-01"), ("de", "u1", "b.csv", "2026-02-01"),
                                      ("en", "u1", "c.csv", "2026-03-01")],
                                     "language string, scrap_url string, file_name string, staged_date string")
    outcomes = outcomes.withColumn("staged_date", F.to_date("staged_date"))
    rows = {r["job_id"]: r for r in L.advance(jobs, outcomes, "WAITING FOR SCRAPING", "WAITING FOR PROCESSING").collect()}
    assert (rows[1]["status"], rows[1]["file_name"], rows[1]["created_date"]) == (
        "WAITING FOR PROCESSING", "b.csv", "2026-02-01")
    assert rows[4]["status"] == "FINISHED"


CLUSTER_POINTS = [("de", 0.0, 3), ("de", 0.1, 4), ("de", 0.05, 3), ("de", 0.5, 9), ("de", 0.55, 10),
                  ("de", 0.45, 9), ("de", 0.9, 17), ("de", 1.0, 18), ("de", 0.95, 19)]


def test_fit_and_labels(spark):
    points = D.feature_points(spark.createDataFrame(CLUSTER_POINTS, "language string, similarity_score double, "
                                                                    "number_char int"))
    table = D.fit_models(points)
    summary = {r["size"]: r for r in D.summarise_model(table, points).collect()}
    assert sorted(summary) == [3]
    labelled = D.label(D.assign(points, table), table).collect()
    by_length = {r["number_char"]: r["difficulty"] for r in labelled}
    assert by_length[3] == "HARD" and by_length[9] == "MEDIUM" and by_length[18] == "EASY"
    reverse = {r["number_char"]: r["difficulty"] for r in D.label(D.assign(points, table), table, True).collect()}
    assert reverse[3] == "EASY" and reverse[18] == "HARD"
    scale = D.exact_scaler(points).first()
    assert scale["mean_length"] == pytest.approx(10.222222, abs=1e-6)
    assert scale["std_similarity"] == pytest.approx(0.369685, abs=1e-6)
    assert scale["std_length"] == pytest.approx(6.051222, abs=1e-6)


def brute_silhouette(points):
    scores = []
    for i, (ci, xi, yi) in enumerate(points):
        by_cluster = {}
        for j, (cj, xj, yj) in enumerate(points):
            if i != j:
                by_cluster.setdefault(cj, []).append(math.dist((xi, yi), (xj, yj)))
        own = by_cluster.get(ci, [])
        if not own:
            scores.append(0.0)
            continue
        a = sum(own) / len(own)
        b = min(sum(v) / len(v) for c, v in by_cluster.items() if c != ci)
        scores.append(0.0 if max(a, b) == 0 else (b - a) / max(a, b))
    return sum(scores) / len(scores)


def test_silhouette_matches_brute_force(spark):
    pts = [(0, 0.0, 3), (0, 0.1, 4), (0, 0.05, 3), (1, 0.5, 9), (1, 0.55, 10), (1, 0.45, 9), (2, 0.9, 17),
           (2, 1.0, 18), (2, 0.95, 19), (2, 0.95, 19), (1, 0.7, 12)]
    df = spark.createDataFrame([("de", c, x, float(y), 1.0) for c, x, y in pts],
                               "language string, cluster int, x double, y double, w double")
    got = D.silhouette(df).first()
    assert got["silhouette"] == pytest.approx(brute_silhouette(pts), abs=1e-9)
    assert got["n"] == len(pts) and got["n_clusters"] == 3
    single = D.silhouette(df.where(F.col("cluster") == 0)).first()
    assert single["silhouette"] is None


def test_silhouette_of_many_points(spark):
    rng = random.Random(5)
    pts = [(rng.randrange(3), rng.choice([0.0, 1.0, 0.5, rng.random()]), rng.randint(1, 12)) for _ in range(300)]
    pts.append((7, 0.25, 40))  # alone in its cluster
    df = spark.createDataFrame([("en", c, x, float(y), 1.0) for c, x, y in pts],
                               "language string, cluster int, x double, y double, w double")
    assert D.silhouette(df).first()["silhouette"] == pytest.approx(brute_silhouette(pts), abs=1e-9)


def test_rankings(spark):
    df = spark.createDataFrame([(g, v) for g in ("a", "b") for v in range(50)] + [("c", 1)], "g string, v int")
    top = top_k_per_group(df, ["g"], [F.col("v").desc()], 3).collect()
    assert sorted((r["g"], r["rank"], r["v"]) for r in top)[:3] == [("a", 1, 49), ("a", 2, 48), ("a", 3, 47)]
    ranked = global_rank(df.repartition(7), [F.col("v"), F.col("g")]).collect()
    assert sorted(r["rank"] for r in ranked) == list(range(1, 102))
    assert {(r["g"], r["v"]): r["rank"] for r in ranked}[("a", 0)] == 1


def test_csv_roundtrip_keeps_values(spark):
    # Cells are made up for the test: quotes, commas, newlines, tabs, spaces, NFD accents, NULL and ''.
    cells = ['a "quoted", word', "line\nbreak", "\ttab ", " lead", "no\xa0break", "é", "", None, "null"]
    rows = [(i, "fr " + c if c is not None else None, c, "cat" if i % 2 else "") for i, c in enumerate(cells)]
    raw = raw_rows(spark, rows).withColumn("staged_at", F.to_timestamp(F.lit("2026-01-02 10:44:43.246619")))
    languages = spark.createDataFrame([("de", "german", "french", "x")],
                                      "language string, base_name_col string, trans_name_col string, "
                                      "crawling_url string")
    zone = tempfile.mkdtemp(prefix="run-csv-") + "/raw-data"
    write_raw_csv(raw, languages, zone)
    write_raw_csv(raw, languages, zone)
    back = read_raw_csv(spark, languages, zone).select(*RAW_COLUMNS)
    assert back.count() == raw.count()
    assert back.exceptAll(raw.select(*RAW_COLUMNS)).count() == 0


def test_versions(spark):
    root = tempfile.mkdtemp(prefix="run-versions-")
    assert read_latest(spark, root + "/t") is None
    write_version(spark.range(3), root + "/t")
    write_version(spark.range(5), root + "/t")
    assert read_latest(spark, root + "/t").count() == 5
