"""Laws a k-means difficulty model must satisfy, since the fit itself is not unique."""

import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from lexiforge.operators import difficulty as D
from lexiforge.operators import vocabulary as voc
from lexiforge.plans import model_jobs


def test_trained_model_laws(spark, data_root):
    tables = f"{data_root}/sf0.001"
    enriched = voc.enrich(spark.read.parquet(f"{tables}/raw_vocab.parquet"),
                          spark.read.parquet(f"{tables}/lexicon.parquet"))
    points = D.feature_points(enriched).cache()
    table = D.fit_models(points)
    summary = D.summarise_model(table, points).collect()
    totals = {r["language"]: r["n"] for r in D.exact_scaler(points).collect()}
    for language, n in totals.items():
        rows = [r for r in summary if r["language"] == language]
        assert len(rows) == 3 and sum(r["size"] for r in rows) == n
        assert sorted(r["difficulty"] for r in rows) == ["EASY", "HARD", "MEDIUM"]

    assigned = D.assign(points, table)
    scale = D.exact_scaler(points)
    z = (assigned.join(scale.drop("n"), "language")
         .withColumn("zs", D.standardise(F.col("similarity_score"), F.col("mean_similarity"), F.col("std_similarity")))
         .withColumn("zl", D.standardise(F.col("number_char").cast("double"), F.col("mean_length"), F.col("std_length"))))
    means = z.groupBy("language", "cluster").agg(
        (F.sum(F.col("zs") * F.col("n_rows")) / F.sum("n_rows")).alias("ms"),
        (F.sum(F.col("zl") * F.col("n_rows")) / F.sum("n_rows")).alias("ml"))
    centres = {(r["language"], r["cluster"]): (r["z_similarity"], r["z_length"]) for r in table.collect()}
    for r in means.collect():
        cs, cl = centres[(r["language"], r["cluster"])]
        assert r["ms"] == pytest.approx(cs, abs=1e-6) and r["ml"] == pytest.approx(cl, abs=1e-6)

    inertia = {r["language"]: r["inertia"] for r in D.held_out_inertia(points, table).collect()}
    vectors = VectorAssembler(inputCols=["zs", "zl"], outputCol="features").transform(z).select("language", "n_rows", "features").cache()
    for language in totals:
        lang_vectors = vectors.where(F.col("language") == language)
        best = min(KMeans(k=3, seed=s, maxIter=300, tol=0.0, weightCol="n_rows").fit(lang_vectors).summary.trainingCost
                   for s in range(10))
        assert inertia[language] <= best * 1.05


def test_too_few_points(spark):
    points = D.feature_points(spark.createDataFrame([("de", 0.5, 3), ("de", 0.5, 3), ("de", 0.2, 4)],
                                                    "language string, similarity_score double, number_char int"))
    with pytest.raises(D.NotEnoughPoints):
        D.fit_models(points)


def test_more_languages_take_no_more_jobs(spark, monkeypatch):
    """Languages and folds are fitted together: the number of passes over the points stays the same."""
    passes = []
    monkeypatch.setattr(D, "_assign_and_sum", lambda *a, f=D._assign_and_sum, **k: passes.append(len(a[1])) or f(*a, **k))
    rows = [("a", i % 2, i % 10 / 10 + i % 3, 3 * (i % 3) + i % 4, 1) for i in range(60)]
    schema = "language string, fold int, similarity_score double, number_char int, n_rows long"
    D.cross_validate(spark.createDataFrame(rows, schema), 2, [5, 300])
    alone = len(passes)
    four = [(language, *r[1:]) for language in "abcd" for r in rows]
    scores = D.cross_validate(spark.createDataFrame(four, schema), 2, [5, 300])
    assert len(scores) == 4 * 2 * 2 and passes[-1] == 8
    assert len(passes) - alone <= alone + 5


def test_models_survive_saving_and_only_missing_ones_are_fitted(spark, data_root, tmp_path, monkeypatch):
    folder = f"{data_root}/sf0.001"
    first = {r.language: r for r in model_jobs.save_and_reload_model(spark, folder, str(tmp_path)).collect()}
    assert first.keys() == {"de", "en"} and all(r.n_rows == r.n_same and r.same_centres for r in first.values())
    model = model_jobs.load_model(spark, str(tmp_path)).where("language = 'de'").collect()
    only = str(tmp_path / "only")
    model_jobs.save_model(spark.createDataFrame(model, model_jobs.MODEL_SCHEMA), only)
    fitted = []
    monkeypatch.setattr(D, "fit_models", lambda p, f=D.fit_models, **k: fitted.extend(r[0] for r in p.select("language").distinct().collect()) or f(p, **k))
    again = model_jobs.save_and_reload_model(spark, folder, only).collect()
    assert fitted == ["en"] and {r.language: r.n_rows for r in again} == {k: r.n_rows for k, r in first.items()}
