"""Difficulty-model jobs: features, scaler, training, grid search, persistence and
grading with a saved or a fresh model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiforge.functions.similarity import distance_from_matched, matched_chars
from lexiforge.functions.text import number_char
from lexiforge.operators import difficulty as D
from lexiforge.operators import ledger as L
from lexiforge.operators import vocabulary as voc
from lexiforge.schemas import EASY, FINISHED, HARD, LEDGER_COLUMNS, MEDIUM, STAGED_KEY, WAITING_AI_PROCESSING
from lexiforge.session import run_folder
from lexiforge.sources.keyed import read_keyed, replace_keys
from lexiforge.sources.tables import load
from lexiforge.sources.zones import write_version, write_zone

GRADED_COLUMNS = voc.ENRICHED_COLUMNS + ["cluster", "difficulty"]
GRADED_SCHEMA = ("language string, scrap_url string, file_name string, staged_date date, pos int, translation string, word string, "
                 "category string, number_char int, frequency double, similarity_score double, cluster int, difficulty string")
LIST_KEY = ["language", "scrap_url"]
MODEL_SCHEMA = "language string, cluster int, " + ", ".join(f"{c} double" for c in D.MODEL_COLUMNS[2:])


def staged_enrichment(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """Enrich the staged rows once and keep them in the pre-processed zone; later
    steps read the zone, so the distance helper never runs twice for a job."""
    raw = load(spark, tables_dir, "raw_vocab")
    lexicon = load(spark, tables_dir, "lexicon")
    return write_zone(voc.enrich(raw, lexicon), f"{out}/pre-processed", ["language"])


def pair_points(spark: SparkSession, tables_dir: str, *by: str) -> DataFrame:
    """Weighted feature points of the staged words, per language and the columns ``by``. Both features
    depend on the word and its translation alone, so the lexicon isn't read."""
    rows = voc.collapse_repeats(voc.complete_rows(load(spark, tables_dir, "raw_vocab")))
    pairs = rows.groupBy("language", *by, "word", "translation").agg(F.count("*").alias("n"))
    scored = pairs.withColumn("matched", matched_chars("word", "translation"))
    return (scored.groupBy("language", *by, distance_from_matched(F.col("matched"), F.col("word"), F.col("translation")).cast("double").alias("similarity_score"),
                           number_char("word").alias("number_char")).agg(F.sum("n").alias("n_rows")))


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted (language, similarity_score, number_char) points of the enriched rows."""
    return pair_points(spark, tables_dir)


def standardise_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per language: rows, mean and population deviation of distance and length."""
    return D.exact_scaler(pair_points(spark, tables_dir))


# --------------------------------------------------------------------------- persistence


def save_model(table: DataFrame, model_dir: str) -> None:
    """Save the centre table, one folder per language; other languages' models stay."""
    (table.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("language")
     .parquet(f"{model_dir}/centres"))


def load_model(spark: SparkSession, model_dir: str) -> DataFrame | None:
    """The saved centre table, or None when no model was saved there."""
    try:
        table = spark.read.parquet(f"{model_dir}/centres")
        table.inputFiles()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise
    return table.select(*D.MODEL_COLUMNS)


def fit_or_load(spark: SparkSession, points: DataFrame, model_dir: str, max_iter: int = 300) -> DataFrame:
    """Load the models saved in ``model_dir``; fit and save those of languages without one."""
    saved = load_model(spark, model_dir)
    missing = points
    if saved is not None:
        missing = points.join(F.broadcast(saved.select("language").distinct()), "language", "left_anti")
        if missing.isEmpty():
            return saved
    save_model(D.fit_models(missing, max_iter=max_iter), model_dir)
    return load_model(spark, model_dir)


def train_difficulty_model(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Three-cluster model per language on (distance, length) of the enriched words:
    centres in standardised units, scaler, cluster sizes and names."""
    out = run_folder(spark, "train_difficulty_model")
    model_dir = model_dir or f"{out}/model"
    enriched = staged_enrichment(spark, tables_dir, out)
    points = D.feature_points(enriched).cache()
    model = fit_or_load(spark, points, model_dir)
    return D.summarise_model(model, points).select(
        *D.MODEL_COLUMNS, "size", "difficulty")


def grade(enriched: DataFrame, model: DataFrame, short_is_easy: bool = False) -> DataFrame:
    """Enriched rows with the cluster and name of their nearest model centre."""
    assigned = D.assign(enriched, model)
    return D.label(assigned, model, short_is_easy).select(*GRADED_COLUMNS)


def publish(spark: SparkSession, graded: DataFrame, store_root: str, lists: DataFrame | None = None) -> DataFrame:
    """Replace the published words of ``lists`` (language, scrap_url; by default those of
    the graded rows) by the new rows, so a rerun adds nothing. A list in ``lists`` without graded
    rows loses its words. Only the parts of the store that hold these lists are written anew."""
    return replace_keys(graded.select(*GRADED_COLUMNS), store_root, LIST_KEY, lists)


def read_words(spark: SparkSession, store_root: str, lists: DataFrame | None = None) -> DataFrame:
    """The published words, of all lists or of those in ``lists`` (language, scrap_url)."""
    return read_keyed(spark, store_root, GRADED_SCHEMA, lists)


def grade_vocabulary(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                     store_root: str | None = None) -> DataFrame:
    """Grade every enriched row with the saved per-language model, write the
    post-processed zone, publish per (language, scrap_url) and only then finish the
    graded jobs in the ledger."""
    out = out_dir or run_folder(spark, "grade_vocabulary")
    enriched = staged_enrichment(spark, tables_dir, out)
    model = load(spark, tables_dir, "difficulty_model")
    written = write_zone(grade(enriched, model), f"{out}/post-processed", ["language"])
    publish(spark, written, store_root or f"{out}/words")
    ledger = load(spark, tables_dir, "crawl_jobs").select(*LEDGER_COLUMNS)
    finished = L.set_status_for_keys(ledger, written, WAITING_AI_PROCESSING, FINISHED)
    write_version(finished, f"{out}/ledger")
    return written


def grade_with_fresh_model(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit a fresh model per language on the enriched rows and label every row."""
    out = out_dir or run_folder(spark, "grade_with_fresh_model")
    enriched = staged_enrichment(spark, tables_dir, out)
    points = D.feature_points(enriched).cache()
    save_model(D.fit_models(points), f"{out}/model")
    model = load_model(spark, f"{out}/model")
    return write_zone(grade(enriched, model), f"{out}/post-processed", ["language"]).select(
        "language", "scrap_url", "file_name", "staged_date", "translation", "word", "category",
        "cluster", "difficulty")


GRID_MAX_ITER = (300, 500, 1000)
N_FOLDS = 5


def grid_search_difficulty(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           settings=GRID_MAX_ITER, n_folds: int = N_FOLDS) -> DataFrame:
    """Five-fold cross-validation of the k-means iteration limit per language,
    scored by held-out negative inertia; the best setting is refitted on all rows
    and saved.

    Folds come from a hash of each row's key, so the split is deterministic. All languages, folds
    and limits are fitted in one loop."""
    out = out_dir or run_folder(spark, "grid_search_difficulty")
    enriched = staged_enrichment(spark, tables_dir, out)
    fold = F.pmod(F.xxhash64(*STAGED_KEY), F.lit(n_folds)).cast("int")
    points = enriched.groupBy("language", fold.alias("fold"), *D.FEATURES).agg(F.count("*").alias("n_rows")).cache()
    results = spark.createDataFrame(D.cross_validate(points, n_folds, settings), "language string, max_iter int, fold int, score double")
    means = results.groupBy("language", "max_iter").agg(F.avg("score").alias("mean_score"))
    best = (means.groupBy("language")
            .agg(F.max_by("max_iter", F.struct("mean_score", -F.col("max_iter"))).alias("_best")))
    chosen = means.join(best, "language").withColumn("chosen", F.col("max_iter") == F.col("_best"))
    by_limit = {}
    for row in best.collect():  # one row per language
        by_limit.setdefault(row["_best"], []).append(row["language"])
    for limit, languages in by_limit.items():
        save_model(D.fit_models(D.feature_points(enriched.where(F.col("language").isin(languages))), max_iter=limit), f"{out}/model")
    return chosen.select("language", "max_iter", "mean_score", "chosen")


def save_and_reload_model(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Save each language's model, reload it in a new session and compare the assignment of every
    enriched row by both. Languages that have a saved model aren't fitted again."""
    model_dir = model_dir or f"{run_folder(spark, 'save_and_reload_model')}/model"
    points = pair_points(spark, tables_dir).cache()
    saved = load_model(spark, model_dir)
    # The models as they are in memory, a few rows per language.
    rows = [] if saved is None else saved.collect()
    missing = points.where(~F.col("language").isin([r["language"] for r in rows]))
    if not missing.isEmpty():
        fitted = D.fit_models(missing)
        rows += fitted.collect()
        save_model(fitted, model_dir)
    reloaded = load_model(spark.newSession(), model_dir).collect()
    model, again = (spark.createDataFrame(x, MODEL_SCHEMA) for x in (rows, reloaded))
    same = {language: sorted(r for r in rows if r["language"] == language) == sorted(r for r in reloaded if r["language"] == language)
            for language in {r["language"] for r in rows}}
    before = D.assign(points, model).select("language", *D.FEATURES, "n_rows", F.col("cluster").alias("_before"))
    return (D.assign(before, again).groupBy("language")
            .agg(F.sum("n_rows").alias("n_rows"), F.sum(F.when(F.col("cluster") == F.col("_before"), F.col("n_rows")).otherwise(0)).alias("n_same"))
            .join(F.broadcast(spark.createDataFrame([*same.items()], "language string, same_centres boolean")), "language"))


def difficulty_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per language and category, the share of published words whose label changes under a freshly fitted model.

    Labels depend on the two features alone, so both models label distinct feature points. The saved model
    and the published words stay as they are."""
    saved = load(spark, tables_dir, "difficulty_model")
    points = pair_points(spark, tables_dir, "category").join(F.broadcast(saved.select("language").distinct()), "language").cache()
    fresh = D.fit_models(points.groupBy("language", *D.FEATURES).agg(F.sum("n_rows").alias("n_rows")))
    old = D.label(D.assign(points, saved), saved).select("language", "category", *D.FEATURES, "n_rows", F.col("difficulty").alias("_old"))
    new = D.label(D.assign(old, fresh), fresh)
    place = {EASY: 0, MEDIUM: 1, HARD: 2}
    order = F.create_map(*[F.lit(x) for pair in place.items() for x in pair])[F.col("difficulty")]
    centres = (fresh.join(D.cluster_labels(fresh), ["language", "cluster"]).groupBy("language")
               .agg(F.array_sort(F.collect_list(F.struct(order.alias("place"), F.array("z_similarity", "z_length").alias("z")))).alias("_c"))
               .select("language", F.flatten(F.transform("_c", lambda c: c["z"])).alias("fresh_centres")))
    changed = F.sum(F.when(F.col("difficulty") != F.col("_old"), F.col("n_rows")).otherwise(0))
    return (new.groupBy("language", "category").agg(F.sum("n_rows").alias("n_words"), changed.alias("n_changed"))
            .join(F.broadcast(centres), "language")
            .select("language", "category", "n_words", "n_changed", (F.col("n_changed") / F.col("n_words")).alias("share_changed"), "fresh_centres"))
