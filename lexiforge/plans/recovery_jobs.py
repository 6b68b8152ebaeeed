"""Jobs that finish, repeat or revive lists which a run has left behind."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiforge.functions.html import pairs_column
from lexiforge.functions.text import is_filled
from lexiforge.operators import difficulty as D
from lexiforge.operators import ledger as L
from lexiforge.operators import vocabulary as voc
from lexiforge.plans.ledger_jobs import parsed_url_lists
from lexiforge.plans.model_jobs import LIST_KEY, grade, publish
from lexiforge.plans.page_jobs import scrape
from lexiforge.schemas import (DEFAULT_HOST, EASY, ERROR_AI_PROCESSING, ERROR_PROCESSING, ERROR_SCRAPING, FILE_NOT_FOUND, FINISHED,
                               HARD, LANGUAGE_NOT_FOUND, LEDGER_COLUMNS, MEDIUM, WAITING_AI_PROCESSING, WAITING_PROCESSING,
                               WAITING_SCRAPING)
from lexiforge.session import run_folder
from lexiforge.sources.tables import load
from lexiforge.sources.zones import write_table, write_version, write_zone

FILE_KEY = ["language", "scrap_url", "file_name"]
#: The stage a job waits for, and the state it gets when that stage fails.
STAGE_ERRORS = {WAITING_SCRAPING: ERROR_SCRAPING, WAITING_PROCESSING: ERROR_PROCESSING, WAITING_AI_PROCESSING: ERROR_AI_PROCESSING}


def _state_after(pairs: dict[str, str]) -> Column:
    """The state that ``pairs`` gives for the present one."""
    return F.create_map(*[F.lit(x) for pair in pairs.items() for x in pair])[F.col("status")]


def check_files(jobs: DataFrame, languages: DataFrame, raw: DataFrame) -> DataFrame:
    """``jobs`` with the reason why a later stage can't take them: unknown language, then no staged file; else null."""
    known = languages.select("language", F.lit(True).alias("_known")).distinct()
    files = raw.join(jobs.select(*FILE_KEY).distinct(), FILE_KEY, "left_semi").select(*FILE_KEY, F.lit(True).alias("_staged")).distinct()
    return (jobs.join(F.broadcast(known), "language", "left").join(files, FILE_KEY, "left")
            .withColumn("reason", F.when(F.col("_known").isNull(), LANGUAGE_NOT_FOUND).when(F.col("_staged").isNull(), FILE_NOT_FOUND))
            .drop("_known", "_staged"))


def with_missing_models(model: DataFrame, enriched: DataFrame, raw: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``model``, and a freshly fitted one for every language of ``enriched`` that it lacks, from all staged words of that language."""
    missing = enriched.select("language").distinct().join(model, "language", "left_anti")
    if missing.isEmpty():
        return model
    words = voc.enrich(raw.join(F.broadcast(missing), "language", "left_semi"), lexicon)
    fitted = D.fit_models(D.feature_points(words).cache())
    return model.select(*D.MODEL_COLUMNS).unionByName(fitted.select(*D.MODEL_COLUMNS))


def finish_waiting(spark: SparkSession, ledger: DataFrame, languages: DataFrame, raw: DataFrame, lexicon: DataFrame, model: DataFrame,
                   out: str, words: str, run_date: str | None = None) -> DataFrame:
    """Take every job that waits for a later stage on to published words, or to the error state of its stage.

    Enriched and labelled rows go to their zones under ``out``, failing jobs with their reason to its rejects, and
    the words of finished lists to the versioned table ``words``. The ledger is written last, so a run that
    is cut short is repeated. With ``run_date``, only jobs created on that date are taken."""
    waiting = ledger.where(F.col("status").isin(WAITING_PROCESSING, WAITING_AI_PROCESSING))
    if run_date is not None:
        waiting = waiting.where(F.col("created_date") == run_date)
    checked = write_table(check_files(waiting, languages, raw), f"{out}/checked")
    passing = checked.where(F.col("reason").isNull())
    checked.where(F.col("reason").isNotNull()).write.parquet(f"{out}/rejects")

    staged = raw.join(passing.select(*FILE_KEY).distinct(), FILE_KEY, "left_semi")
    enriched = write_zone(voc.enrich(staged, lexicon), f"{out}/pre-processed", ["language"])
    graded = write_zone(grade(enriched, with_missing_models(model, enriched, raw, lexicon)), f"{out}/post-processed", ["language"])
    publish(spark, graded, words, passing)

    outcome = F.when(F.col("reason").isNull(), FINISHED).otherwise(_state_after(STAGE_ERRORS))
    states = checked.select("job_id", outcome.alias("status"), "reason", *FILE_KEY)
    write_version(L.set_states(ledger, states), f"{out}/ledger")
    counts = graded.groupBy(*FILE_KEY).agg(F.count("*").alias("n_words"), *[
        F.count_if(F.col("difficulty") == label).alias(f"n_{label.lower()}") for label in (EASY, MEDIUM, HARD)])
    numbers = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_words", "n_easy", "n_medium", "n_hard")]
    return states.join(counts, FILE_KEY, "left").select("job_id", "status", "reason", *numbers)


def finish_waiting_jobs(spark: SparkSession, tables_dir: str, run_date: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Every job left between stages with its new state and the words published from its file."""
    out = out_dir or run_folder(spark, "finish_waiting_jobs")
    ledger = load(spark, tables_dir, "crawl_jobs").select(*LEDGER_COLUMNS)
    tables = [load(spark, tables_dir, name) for name in ("lang_config", "raw_vocab", "lexicon", "difficulty_model")]
    return finish_waiting(spark, ledger, *tables, out, f"{out}/words", run_date)


def recover_failed_jobs(spark: SparkSession, tables_dir: str, host: str = DEFAULT_HOST, out_dir: str | None = None) -> DataFrame:
    """Failed jobs go back to the stage that failed them if its checks pass by now; the others keep their state and get the reason."""
    ledger = load(spark, tables_dir, "crawl_jobs").select(*LEDGER_COLUMNS)
    languages = F.broadcast(load(spark, tables_dir, "lang_config"))
    scraping = L.validate(ledger.where(F.col("status") == ERROR_SCRAPING), languages, load(spark, tables_dir, "page_snapshots"), host)
    later = check_files(ledger.where(F.col("status").isin(ERROR_PROCESSING, ERROR_AI_PROCESSING)), languages, load(spark, tables_dir, "raw_vocab"))
    checked = scraping.select("job_id", "status", "reason").unionByName(later.select("job_id", "status", "reason"))
    retry = _state_after({error: stage for stage, error in STAGE_ERRORS.items()})
    out = out_dir or run_folder(spark, "recover_failed_jobs")
    states = write_table(checked.select("job_id", F.when(F.col("reason").isNull(), retry).otherwise(F.col("status")).alias("status"), "reason"), f"{out}/states")
    write_version(L.set_states(ledger, states), f"{out}/ledger")
    return states


def changed_lists(lists: DataFrame, raw: DataFrame, snapshots: DataFrame) -> DataFrame:
    """(language, scrap_url, snapshot_id, n_added, n_removed) for those ``lists`` whose page has other word pairs than their last staging.

    A pair is compared by a 64-bit hash. Each list's hashes form one small set whatever the order, number and
    copies of its rows, so no text moves but the pages that are parsed. A list never staged, or without a
    page fetched since, is left out; a page without a table has no pairs."""
    key = ["language", "scrap_url"]
    staged = raw.join(lists.select(*key).distinct(), key, "left_semi")
    pair = F.when(is_filled("translation") & is_filled("word"), F.xxhash64("translation", "word"))
    last = staged.groupBy(*key).agg(F.max("staged_at").alias("staged_at"))
    before = (staged.join(last, [*key, "staged_at"]).groupBy(*key, "staged_at").agg(F.collect_set(pair).alias("_before")))
    pages = L.latest_ok_snapshots(snapshots, before.select(F.col("scrap_url").alias("url")))
    newer = (before.join(pages.withColumnRenamed("url", "scrap_url"), "scrap_url").where(F.col("fetched_at") > F.col("staged_at"))
             .withColumn("_p", pairs_column(F.col("html"))))
    filled = F.filter("_p.pairs", lambda p: (p["translation"] != "") & (p["word"] != ""))
    both = newer.withColumn("_now", F.array_distinct(F.transform(filled, lambda p: F.xxhash64(p["translation"], p["word"]))))
    counts = both.select(*key, "snapshot_id", F.size(F.array_except("_now", "_before")).cast("long").alias("n_added"),
                         F.size(F.array_except("_before", "_now")).cast("long").alias("n_removed"))
    return counts.where("n_added + n_removed > 0")


def requeue_changed_lists(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Finished jobs whose page has changed since it was staged; the new ledger has them wait for scraping again."""
    ledger = load(spark, tables_dir, "crawl_jobs").select(*LEDGER_COLUMNS)
    finished = ledger.where(F.col("status") == FINISHED).select("job_id", "language", "scrap_url")
    changed = changed_lists(finished, load(spark, tables_dir, "raw_vocab"), load(spark, tables_dir, "page_snapshots"))
    out = out_dir or run_folder(spark, "requeue_changed_lists")
    jobs = write_table(finished.join(changed, ["language", "scrap_url"]).select("job_id", *changed.columns), f"{out}/changed")
    write_version(L.set_status_for_jobs(ledger, jobs, FINISHED, WAITING_SCRAPING), f"{out}/ledger")
    return jobs


def publish_requested_lists(spark: SparkSession, tables_dir: str, requests: DataFrame | None = None, run_date: str = "2026-06-01",
                            out_dir: str | None = None) -> DataFrame:
    """Take the requested lists (language, scrap_url; by default all in the saved URL lists) from page to published words.

    A request is checked like a waiting job, whatever state the ledger has for it, and gets a job if it has
    none. Rejected requests are written with their reason. After the words, the ledger finishes the published lists
    and puts the rejected ones in error, so running again changes nothing."""
    out = out_dir or run_folder(spark, "publish_requested_lists")
    if requests is None:
        requests = parsed_url_lists(load(spark, tables_dir, "url_list_files")).where(~F.col("corrupt"))
    requests = write_table(requests.select(*LIST_KEY).distinct(), f"{out}/requests")
    languages, lexicon, model, snapshots = (load(spark, tables_dir, name) for name in ("lang_config", "lexicon", "difficulty_model", "page_snapshots"))
    queue = requests.select(F.lit(0).cast("long").alias("job_id"), *LIST_KEY, F.lit(WAITING_SCRAPING).alias("status"),
                            F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("string").alias("created_date"))
    rows, checked, _ = scrape(queue, F.broadcast(languages), snapshots, run_date)
    checked = write_table(checked.select(*LIST_KEY, "reason"), f"{out}/checked")
    checked.where(F.col("reason").isNotNull()).write.parquet(f"{out}/rejects")

    staged = write_zone(rows.withColumn("staged_date", F.to_date(F.lit(run_date))), f"{out}/raw-data", ["language"])
    graded = write_zone(grade(voc.enrich(staged, lexicon), model), f"{out}/post-processed", ["language"])
    publish(spark, graded, f"{out}/words", checked.where(F.col("reason").isNull()))

    ledger = L.insert_missing(load(spark, tables_dir, "crawl_jobs").select(*LEDGER_COLUMNS), requests)
    outcome = F.when(F.col("reason").isNull(), FINISHED).otherwise(ERROR_SCRAPING)
    states = ledger.select("job_id", *LIST_KEY).join(checked, LIST_KEY).select("job_id", outcome.alias("status"))
    write_version(L.set_states(ledger, states), f"{out}/ledger")
    return graded.select(*LIST_KEY, "pos", "translation", "word", "category", "number_char", "frequency", "similarity_score", "difficulty")
