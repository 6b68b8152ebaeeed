"""Incremental jobs on Structured Streaming.

Every job reads a folder of arriving files as a stream (file source, declared
schema, checkpointed offsets), so a restart only reads files not yet committed.
Each micro-batch is written with ``foreachBatch`` to its own ``batch_id=<n>``
folder, replaced as a whole if the batch is replayed, which makes a replay a
no-op. The result tables are views over all batch folders that merge what
different batches contributed: the smallest pos of a repeated staged row, the
latest-fetched snapshot of a page, or the running token counts kept in the
streaming state store. Published words, the lexicon and arriving pages are kept in tables
bucketed by key, so that a batch rewrites only what it touches. The end-to-end job then works
through the ledger, so pages and jobs may come in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lexiforge.functions import urls
from lexiforge.operators import difficulty as D
from lexiforge.operators import ledger as L
from lexiforge.operators import vocabulary as voc
from lexiforge.plans.lexicon_jobs import corpus_tokens, lexicon_from_counts
from lexiforge.plans.model_jobs import GRADED_COLUMNS, LIST_KEY, publish, read_words
from lexiforge.plans.page_jobs import index_links, page_pairs
from lexiforge.plans.pipeline import process_jobs
from lexiforge.schemas import (CORPUS_SCHEMA, DEFAULT_HOST, FINISHED, LEDGER_COLUMNS, RAW_SCHEMA, SNAPSHOT_SCHEMA,
                               STAGED_KEY, WAITING_AI_PROCESSING, WAITING_SCRAPING)
from lexiforge.session import run_folder
from lexiforge.sources.keyed import read_keyed, replace_keys
from lexiforge.sources.zones import read_latest, write_version


def read_arrivals(spark: SparkSession, folder: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the Parquet files landing in ``folder``, oldest first; a batch takes all
    that have arrived, or at most ``max_files_per_trigger``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def _read_batches(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        df = spark.read.parquet(root)
        df.inputFiles()
        return df
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


# --------------------------------------------------------------------------- enrichment


def _enriched_batch(batch: DataFrame, lexicon: DataFrame, extra_key: tuple[str, ...] = ()) -> DataFrame:
    """Clean and enrich one batch; repeats inside the batch collapse here, repeats
    across batches in the view."""
    by = ["language", "word", "translation"]
    clean = voc.complete_rows(batch).repartition(*by).groupBy(*STAGED_KEY, *extra_key).agg(F.min("pos").alias("pos"))
    features = voc.pair_features(clean, lexicon)
    return (clean.join(features, ["language", "word", "translation"], "left")
            .select(*voc.ENRICHED_COLUMNS, *extra_key))


def start_enrich_stream(spark: SparkSession, landing: str, lexicon: DataFrame, out: str,
                        checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Enrich staged raw rows as their files arrive."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        _enriched_batch(batch, lexicon).write.mode("overwrite").parquet(_batch_path(f"{out}/batches", batch_id))

    return _start(read_arrivals(spark, landing, RAW_SCHEMA), handle, checkpoint, available_now)


def merge_staged(rows: DataFrame, extra: list[str]) -> DataFrame:
    """One row per staged key across batches, with the smallest pos; the other
    columns depend only on the key, so any copy's values are the row's."""
    return (rows.groupBy(*STAGED_KEY)
            .agg(F.min("pos").alias("pos"), *[F.first(c).alias(c) for c in extra]))


def enriched_view(spark: SparkSession, out: str) -> DataFrame:
    rows = _read_batches(spark, f"{out}/batches")
    if rows is None:
        return spark.createDataFrame([], "language string")
    merged = merge_staged(rows, ["number_char", "frequency", "similarity_score"])
    return merged.select(*voc.ENRICHED_COLUMNS)


# --------------------------------------------------------------------------- grading


def start_grade_stream(spark: SparkSession, landing: str, lexicon: DataFrame, model: DataFrame,
                       ledger: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Grade staged rows as they arrive with a frozen model: the model table is
    read once when the stream starts and never refitted. Each batch joins the published words of
    its lists, where a replay changes nothing, before the ledger version that finishes its jobs."""
    frozen = model.cache()
    words = f"{out}/words"

    def handle(batch: DataFrame, batch_id: int) -> None:
        graded = D.label(D.assign(_enriched_batch(batch, lexicon), frozen), frozen)
        path = _batch_path(f"{out}/batches", batch_id)
        graded.write.mode("overwrite").parquet(path)
        arrived = spark.read.parquet(path)
        keys = arrived.select(*LIST_KEY).distinct()
        if keys.isEmpty():
            return
        known = read_words(spark, words, keys).unionByName(arrived.select(*GRADED_COLUMNS))
        publish(spark, merge_staged(known, ["number_char", "frequency", "similarity_score", "cluster", "difficulty"]), words)
        current = read_latest(spark, f"{out}/ledger") or ledger
        write_version(L.set_status_for_keys(current.select(*LEDGER_COLUMNS), keys, WAITING_AI_PROCESSING,
                                            FINISHED), f"{out}/ledger")

    return _start(read_arrivals(spark, landing, RAW_SCHEMA), handle, checkpoint, available_now)


def graded_view(spark: SparkSession, out: str) -> DataFrame:
    return read_words(spark, f"{out}/words")


# --------------------------------------------------------------------------- lexicon


COUNTS = "language string, token string, n long"


def start_lexicon_stream(spark: SparkSession, landing: str, out: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Running token counts in the streaming state store (checkpointed); each batch
    puts the counts it changed into the lexicon's table."""
    lines = read_arrivals(spark, landing, CORPUS_SCHEMA)
    counts = corpus_tokens(lines).groupBy("language", "token").agg(F.count(F.lit(1)).alias("n"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        path = _batch_path(f"{out}/counts", batch_id)
        batch.write.mode("overwrite").parquet(path)
        replace_keys(spark.read.schema(COUNTS).parquet(path), f"{out}/lexicon", ["language", "token"])

    writer = (counts.writeStream.outputMode("update").foreachBatch(handle)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def lexicon_view(spark: SparkSession, out: str) -> DataFrame:
    """The lexicon as of the last batch, with each token's share of its language."""
    return lexicon_from_counts(read_keyed(spark, f"{out}/lexicon", COUNTS))


# --------------------------------------------------------------------------- scraping


def scrape_targets(jobs: DataFrame, languages: DataFrame, host: str = DEFAULT_HOST) -> DataFrame:
    """(language, scrap_url, category) of every waiting job that passes the checks
    that do not need the page: known language, allowed URL, non-empty category."""
    waiting = jobs.where(F.col("status") == WAITING_SCRAPING).select("language", "scrap_url").distinct()
    known = waiting.join(languages.select("language"), "language", "left_semi")
    return (known.where(urls.allowed_url("scrap_url", host))
            .withColumn("category", urls.category_slug("scrap_url"))
            .where(urls.has_category("category")))


def start_scrape_stream(spark: SparkSession, landing: str, out: str, checkpoint: str, host: str = DEFAULT_HOST,
                        available_now: bool = True) -> StreamingQuery:
    """Extract word pairs from arriving pages of the allowed site. Each batch records which
    snapshots it saw (even pages without a table) and their rows. Pages are kept whether or
    not a job asks for them yet, so a job queued later finds its words."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        pages = (batch.where((F.col("http_status") == 200) & urls.allowed_url("url", host))
                 .dropDuplicates(["snapshot_id"]).withColumnRenamed("url", "scrap_url"))
        pages.select("scrap_url", "snapshot_id", "fetched_at").write.mode("overwrite").parquet(
            _batch_path(f"{out}/snapshots", batch_id))
        rows, _ = page_pairs(pages.where(F.col("html").isNotNull()), ["scrap_url", "snapshot_id"])
        rows.write.mode("overwrite").parquet(_batch_path(f"{out}/rows", batch_id))

    return _start(read_arrivals(spark, landing, SNAPSHOT_SCHEMA), handle, checkpoint, available_now)


def scraped_view(spark: SparkSession, out: str, targets: DataFrame) -> DataFrame:
    """Rows of each target list's latest-fetched snapshot seen so far (ties: highest
    snapshot_id), whatever order the snapshots arrived in."""
    seen = _read_batches(spark, f"{out}/snapshots")
    rows = _read_batches(spark, f"{out}/rows")
    latest = (seen.groupBy("scrap_url").agg(F.max(F.struct("fetched_at", "snapshot_id")).alias("_l"))
              .select("scrap_url", F.col("_l.snapshot_id").alias("snapshot_id")))
    chosen = (rows.join(latest, ["scrap_url", "snapshot_id"]).dropDuplicates(["snapshot_id", "scrap_url", "pos"])
              .join(targets, "scrap_url"))
    return chosen.select("language", "scrap_url", "pos", "translation", "word", "category")


# --------------------------------------------------------------------------- end to end


PAGE_TIMES = ["url", "snapshot_id", "fetched_at"]


def newest_pages(pages: DataFrame) -> DataFrame:
    """One row per url: the latest fetched, ties to the highest snapshot_id."""
    return (pages.groupBy("url").agg(F.max_by(F.struct(*SNAPSHOT_SCHEMA.names), F.struct("fetched_at", "snapshot_id")).alias("_p"))
            .select("_p.*"))


def start_page_stream(spark: SparkSession, landing: str, out: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Keep the newest successfully fetched page of each url that arrives, for ``process_arrivals``.

    Pages lie in buckets by url, and a batch only touches those of its own urls. A small table
    beside them tells which snapshot is the newest, so finding out what is new reads no page."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        path = _batch_path(f"{out}/arrived", batch_id)
        newest_pages(batch.where(F.col("http_status") == 200)).write.mode("overwrite").parquet(path)
        arrived = spark.read.schema(SNAPSHOT_SCHEMA).parquet(path)
        urls_ = arrived.select("url")
        if urls_.isEmpty():
            return
        pages = newest_pages(read_keyed(spark, f"{out}/pages", SNAPSHOT_SCHEMA, urls_).unionByName(arrived))
        stored = replace_keys(pages, f"{out}/pages", ["url"]).join(urls_, "url", "left_semi")
        replace_keys(stored.select(*PAGE_TIMES), f"{out}/page-times", ["url"])

    return _start(read_arrivals(spark, landing, SNAPSHOT_SCHEMA), handle, checkpoint, available_now)


def process_arrivals(spark: SparkSession, jobs: DataFrame, languages: DataFrame, lexicon: DataFrame, model: DataFrame,
                     out: str, run_date: str = "2026-06-01") -> DataFrame:
    """Carry new pages and jobs on to published, labelled words; returns all published words.

    New links of index pages and new rows of ``jobs`` join the queue. Jobs waiting for scraping
    are processed once their page is there and wait until then. Lists whose page has arrived
    anew since they were published are done again. Only pages that are new to a list or language are
    read. Words and ledger versions are written before the table of processed snapshots, so a run
    that was cut short is repeated, not skipped."""
    times = read_keyed(spark, f"{out}/page-times", "url string, snapshot_id long, fetched_at timestamp")
    latest = times.select(F.col("url").alias("scrap_url"), "snapshot_id")
    done = read_latest(spark, f"{out}/processed")
    done = spark.createDataFrame([], "language string, scrap_url string, snapshot_id long") if done is None else done
    ledger = read_latest(spark, f"{out}/ledger")
    jobs = jobs.select(*LEDGER_COLUMNS)
    ledger = jobs if ledger is None else L.insert_missing(ledger, jobs)

    index = languages.select("language", F.col("crawling_url").alias("scrap_url")).join(latest, "scrap_url").select(*done.columns)
    new_index = index.join(done, done.columns, "left_anti")
    found, _ = index_links(languages.join(new_index.select("language"), "language", "left_semi"),
                           read_keyed(spark, f"{out}/pages", SNAPSHOT_SCHEMA, new_index.select(F.col("scrap_url").alias("url"))))
    ledger = L.insert_missing(ledger, found)
    changed = done.join(latest.withColumnRenamed("snapshot_id", "newest"), "scrap_url").where("newest != snapshot_id")
    ledger = write_version(L.set_status_for_keys(ledger, changed, FINISHED, WAITING_SCRAPING), f"{out}/ledger")

    waiting = ledger.where(F.col("status") == WAITING_SCRAPING)
    ready = waiting.join(latest, "scrap_url", "left_semi").select(*LEDGER_COLUMNS)
    handled = ready.select(*LIST_KEY).distinct().join(latest, "scrap_url").select(*done.columns).unionByName(new_index)
    if not handled.isEmpty():
        others = ledger.join(ready.select("job_id"), "job_id", "left_anti").select(*LEDGER_COLUMNS)
        run = run_folder(spark, "arrivals")
        pages = read_keyed(spark, f"{out}/pages", SNAPSHOT_SCHEMA, ready.select(F.col("scrap_url").alias("url")).distinct())
        process_jobs(spark, ready, languages, pages, lexicon, model, f"{out}/words", run, run_date)
        write_version(read_latest(spark, f"{run}/ledger").unionByName(others), f"{out}/ledger")
        write_version(handled.unionByName(done.join(handled, LIST_KEY, "left_anti")), f"{out}/processed")
    return read_words(spark, f"{out}/words")
