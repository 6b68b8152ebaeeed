"""Jobs over the job ledger, saved URL lists and page snapshots."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexiforge.functions.jsonlists import parse_url_list
from lexiforge.operators import ledger as L
from lexiforge.operators.ranking import top_k_per_group
from lexiforge.operators.vocabulary import staged_pairs
from lexiforge.schemas import (DEFAULT_HOST, LEDGER_COLUMNS, WAITING_AI_PROCESSING, WAITING_PROCESSING,
                               WAITING_SCRAPING)
from lexiforge.session import run_folder
from lexiforge.sources.tables import load
from lexiforge.sources.zones import write_version

DEFAULT_FIND_FILTER = {"status": WAITING_SCRAPING, "language": "de"}
DEFAULT_PROJECTION = ("job_id", "language", "scrap_url")


def find_jobs_by_example(spark: SparkSession, tables_dir: str,
                         filter_: Mapping[str, object] | None = None,
                         projection: Sequence[str] = DEFAULT_PROJECTION) -> DataFrame:
    """Ledger rows matching a conjunction of exact equalities, projected."""
    jobs = load(spark, tables_dir, "crawl_jobs")
    return L.find(jobs, DEFAULT_FIND_FILTER if filter_ is None else filter_, projection)


def update_jobs(spark: SparkSession, tables_dir: str, filter_: Mapping[str, object] | None = None,
                values: Mapping[str, object] | None = None, first_only: bool = False) -> DataFrame:
    """The ledger with new values set on matching rows (all, or the first by job_id)."""
    jobs = load(spark, tables_dir, "crawl_jobs")
    filter_ = {"status": "ERROR WHILE SCRAPING"} if filter_ is None else filter_
    values = {"status": WAITING_SCRAPING, "file_name": None} if values is None else values
    return L.update(jobs, filter_, values, first_only)


def delete_jobs(spark: SparkSession, tables_dir: str,
                filter_: Mapping[str, object] | None = None) -> DataFrame:
    """The ledger without the rows matching a filter."""
    jobs = load(spark, tables_dir, "crawl_jobs")
    return L.delete(jobs, {"language": "es"} if filter_ is None else filter_)


def next_pending_jobs(spark: SparkSession, tables_dir: str, n: int = 1,
                      status: str = WAITING_SCRAPING) -> DataFrame:
    """Up to n pending jobs per language, numbered 1..m (smallest job ids first)."""
    jobs = load(spark, tables_dir, "crawl_jobs").where(F.col("status") == status)
    ranked = top_k_per_group(jobs, ["language"], [F.col("job_id")], n)
    return ranked.select("language", "rank", "job_id", "scrap_url")


def advance_job_states(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Finished scrapes (staged files) move their waiting jobs to processing; the
    new ledger is written as a new version after the staged data exists."""
    jobs = load(spark, tables_dir, "crawl_jobs")
    raw = load(spark, tables_dir, "raw_vocab")
    advanced = L.advance(jobs, raw, WAITING_SCRAPING, WAITING_PROCESSING)
    return write_version(advanced, f"{out_dir or run_folder(spark, 'advance_job_states')}/ledger")


def validate_scrape_jobs(spark: SparkSession, tables_dir: str, host: str = DEFAULT_HOST,
                         strict: bool = False, out_dir: str | None = None) -> DataFrame:
    """Reject reason and error state of every job waiting for scraping.

    Rejected jobs are written to a rejects table; in strict mode the run fails on
    the first reject instead."""
    jobs = load(spark, tables_dir, "crawl_jobs").where(F.col("status") == WAITING_SCRAPING)
    languages = F.broadcast(load(spark, tables_dir, "lang_config"))
    snapshots = load(spark, tables_dir, "page_snapshots")
    checked = L.validate(jobs, languages, snapshots, host).select(
        "job_id", "language", "scrap_url", "reason", "error_status")
    rejects = checked.where(F.col("reason").isNotNull())
    if strict:
        first = rejects.select("job_id", "reason").first()
        if first is not None:
            raise ValueError(f"job {first['job_id']} rejected: {first['reason']}")
    out = out_dir or run_folder(spark, "validate_scrape_jobs")
    rejects.write.mode("overwrite").parquet(f"{out}/rejects")
    return checked.select("job_id", "reason", "error_status")


def resolve_job_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each job with its language configuration, or known = false."""
    jobs = load(spark, tables_dir, "crawl_jobs")
    config = F.broadcast(load(spark, tables_dir, "lang_config").select(
        "language", "base_name_col", "trans_name_col", F.lit(True).alias("known")))
    return (jobs.join(config, "language", "left")
            .select("job_id", "language", "base_name_col", "trans_name_col",
                    F.coalesce(F.col("known"), F.lit(False)).alias("known")))


def resolve_job_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest status-200 snapshot of every queued URL, or found = false."""
    jobs = load(spark, tables_dir, "crawl_jobs").select("scrap_url").distinct()
    best = L.latest_ok_snapshots(load(spark, tables_dir, "page_snapshots"))
    joined = jobs.join(best.withColumnRenamed("url", "scrap_url"), "scrap_url", "left")
    return joined.select("scrap_url", "snapshot_id", "fetched_at", "html",
                         F.col("snapshot_id").isNotNull().alias("found"))


def job_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jobs and distinct URLs per (language, status)."""
    jobs = load(spark, tables_dir, "crawl_jobs")
    return jobs.groupBy("language", "status").agg(
        F.count(F.lit(1)).alias("n_docs"), F.countDistinct("scrap_url").alias("n_urls"))


def ledger_file_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File names only the ledger knows (missing files) or only the staged rows hold
    (orphan files)."""
    jobs = load(spark, tables_dir, "crawl_jobs").where(F.col("file_name").isNotNull())
    raw = load(spark, tables_dir, "raw_vocab")
    ledger_names = jobs.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_jobs"))
    staged_names = raw.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_rows"))
    both = ledger_names.join(staged_names, "file_name", "full_outer")
    return (both.where(F.col("n_jobs").isNull() | F.col("n_rows").isNull())
            .select("file_name",
                    F.when(F.col("n_rows").isNull(), F.lit("missing_file"))
                    .otherwise(F.lit("orphan_file")).alias("kind"),
                    F.coalesce(F.col("n_jobs"), F.lit(0)).cast("long").alias("n_jobs"),
                    F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows")))


def stranded_jobs(spark: SparkSession, tables_dir: str, run_date: str = "2026-12-31") -> DataFrame:
    """Jobs waiting for a later stage whose created_date is before the run date,
    missing or invalid: a stage that only looks at its own run date skips them."""
    jobs = load(spark, tables_dir, "crawl_jobs").where(
        F.col("status").isin(WAITING_PROCESSING, WAITING_AI_PROCESSING))
    well_formed = F.col("created_date").rlike(r"^\d{4}-\d{2}-\d{2}$")
    parsed = F.when(well_formed, F.to_date(F.try_to_timestamp(F.col("created_date"), F.lit("yyyy-MM-dd"))))
    run_day = F.to_date(F.lit(run_date))
    out = jobs.withColumn("_d", parsed)
    return (out.where(F.col("_d").isNull() | (F.col("_d") < run_day))
            .select("job_id", "language", "scrap_url", "status", "created_date",
                    F.datediff(run_day, F.col("_d")).cast("int").alias("age_days")))


def file_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged file names claimed by two or more (language, scrap_url)."""
    jobs = load(spark, tables_dir, "crawl_jobs").where(F.col("file_name").isNotNull())
    raw = load(spark, tables_dir, "raw_vocab")
    claims = (jobs.select("file_name", "language", "scrap_url", F.lit(True).alias("from_ledger"))
              .unionByName(raw.select("file_name", "language", "scrap_url",
                                      F.lit(False).alias("from_ledger")))
              .groupBy("file_name", "language", "scrap_url")
              .agg(F.max("from_ledger").alias("from_ledger")))
    grouped = claims.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lists"),
        F.array_sort(F.collect_set("language")).alias("languages"),
        F.max("from_ledger").alias("in_ledger"))
    return grouped.where(F.col("n_lists") >= 2).select("file_name", "n_lists", "languages", "in_ledger")


def duplicate_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger keys held by two or more job documents and the states they hold."""
    jobs = load(spark, tables_dir, "crawl_jobs")
    grouped = jobs.groupBy("language", "scrap_url").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.array_sort(F.collect_list("job_id")).alias("job_ids"),
        F.array_sort(F.collect_set("status")).alias("statuses"))
    return (grouped.where(F.col("n_docs") >= 2)
            .withColumn("conflicting", F.size("statuses") > 1)
            .select("language", "scrap_url", "n_docs", "job_ids", "statuses", "conflicting"))


def changed_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages whose content changed between successful fetches.

    Pages are compared by a SHA-256 digest of their html (NULL kept distinct), so the
    ordered pass over each url's fetches moves small rows, not whole pages."""
    snaps = load(spark, tables_dir, "page_snapshots").where(F.col("http_status") == 200)
    fetches = snaps.select("url", "snapshot_id", "fetched_at",
                           F.coalesce(F.sha2("html", 256), F.lit("<null>")).alias("digest")).distinct()
    w = Window.partitionBy("url").orderBy("fetched_at", "snapshot_id")
    marked = (fetches.withColumn("_prev", F.lag("digest").over(w))
              .withColumn("_changed", F.col("_prev").isNotNull() & (F.col("_prev") != F.col("digest"))))
    grouped = marked.groupBy("url").agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.countDistinct("digest").alias("n_versions"),
        F.count(F.when(F.col("_changed"), F.lit(1))).alias("n_changes"),
        F.max(F.when(F.col("_changed"), F.col("fetched_at"))).alias("last_changed_at"))
    return grouped.where(F.col("n_fetches") >= 2)


def list_revision_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs a list gained or lost between its two latest stagings."""
    raw = load(spark, tables_dir, "raw_vocab")
    key = ["language", "scrap_url"]
    stagings = raw.select(*key, "staged_date", "file_name").distinct()
    latest_two = top_k_per_group(stagings, key, [F.col("staged_date").desc(), F.col("file_name").desc()],
                                 2, rank_col="_rank")
    has_two = latest_two.groupBy(*key).agg(F.max("_rank").alias("_n")).where(F.col("_n") == 2).select(*key)
    chosen = latest_two.join(has_two, key, "left_semi")
    pairs = staged_pairs(raw, [*key, "staged_date", "file_name", "translation", "word"])
    tagged = pairs.join(chosen, [*key, "staged_date", "file_name"]).select(*key, "translation", "word", "_rank")
    grouped = tagged.groupBy(*key, "translation", "word").agg(
        F.max(F.col("_rank") == 1).alias("_in_latest"), F.max(F.col("_rank") == 2).alias("_in_previous"))
    return (grouped.where(F.col("_in_latest") != F.col("_in_previous"))
            .select(*key, "translation", "word",
                    F.when(F.col("_in_latest"), F.lit("added")).otherwise(F.lit("removed")).alias("change")))


def parsed_url_lists(files: DataFrame) -> DataFrame:
    """One row per listed URL of each saved list; a corrupt file gives one row with
    NULL pos and scrap_url."""
    parsed = files.select("file_id", "language", "saved_at", parse_url_list("body").alias("_p"))
    nothing = F.array(F.lit(None).cast("struct<pos: int, scrap_url: string>"))
    urls = F.when(F.col("_p.corrupt"), nothing).otherwise(F.col("_p.urls"))
    return (parsed.select("file_id", "language", "saved_at", F.explode(urls).alias("_u"), F.col("_p.corrupt").alias("corrupt"))
            .select("file_id", "language", "saved_at", "_u.pos", "_u.scrap_url", "corrupt"))


def parse_url_list_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved URL lists exploded to one row per URL, corrupt files flagged."""
    return parsed_url_lists(load(spark, tables_dir, "url_list_files"))


def insert_jobs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The ledger plus one waiting job per saved-list URL it does not hold yet."""
    jobs = load(spark, tables_dir, "crawl_jobs").select(*LEDGER_COLUMNS)
    urls_df = parsed_url_lists(load(spark, tables_dir, "url_list_files")).where(~F.col("corrupt"))
    new_ledger = L.insert_missing(jobs, urls_df)
    return write_version(new_ledger, f"{out_dir or run_folder(spark, 'insert_jobs')}/ledger")


def latest_usable_lists(files: DataFrame, languages: DataFrame) -> DataFrame:
    """(language, pos, scrap_url) of each configured language's most recent saved
    list that holds at least one URL (ties: highest file_id)."""
    parsed = parsed_url_lists(files).where(~F.col("corrupt"))
    usable = parsed.select("file_id", "language", "saved_at").distinct()
    usable = usable.join(languages.select("language"), "language", "left_semi")
    best = (usable.groupBy("language").agg(F.max(F.struct("saved_at", "file_id")).alias("_b"))
            .select("language", F.col("_b.file_id").alias("file_id")))
    return parsed.join(best, ["language", "file_id"]).select("language", "pos", "scrap_url")


def reseed_from_saved_url_lists(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each configured language's queue rebuilt from its latest usable saved list."""
    jobs = load(spark, tables_dir, "crawl_jobs").select(*LEDGER_COLUMNS)
    languages = F.broadcast(load(spark, tables_dir, "lang_config"))
    links = latest_usable_lists(load(spark, tables_dir, "url_list_files"), languages)
    new_ledger = L.reseed(jobs, links)
    return write_version(new_ledger, f"{out_dir or run_folder(spark, 'reseed_from_saved_url_lists')}/ledger")


def export_url_lists(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One compact JSON array of ``{"scrap_url": url}`` per ledger language, in
    job_id order; each language's file replaces its previous one."""
    jobs = load(spark, tables_dir, "crawl_jobs")
    grouped = jobs.groupBy("language").agg(
        F.array_sort(F.collect_list(F.struct("job_id", "scrap_url"))).alias("_jobs"))
    bodies = grouped.select(
        "language", F.size("_jobs").cast("int").alias("url_count"),
        F.to_json(F.transform("_jobs", lambda j: F.struct(j["scrap_url"].alias("scrap_url"))),
                  {"ignoreNullFields": "false"}).alias("body"))
    out = f"{out_dir or run_folder(spark, 'export_url_lists')}/url_lists"
    (bodies.select("language", "body").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("language").text(out))
    return bodies


# Reference SQL (DuckDB) for the deterministic ledger queries.
FIND_JOBS_BY_EXAMPLE_SQL = """
SELECT job_id, language, scrap_url FROM crawl_jobs
WHERE status IS NOT DISTINCT FROM 'WAITING FOR SCRAPING' AND language IS NOT DISTINCT FROM 'de'
"""

DELETE_JOBS_SQL = """
SELECT * FROM crawl_jobs WHERE NOT coalesce(language IS NOT DISTINCT FROM 'es', false)
"""

RESOLVE_JOB_LANGUAGE_SQL = """
SELECT j.job_id, j.language, c.base_name_col, c.trans_name_col, c.language IS NOT NULL AS known
FROM crawl_jobs j LEFT JOIN lang_config c ON c.language = j.language
"""

JOB_STATUS_SUMMARY_SQL = """
SELECT language, status, count(*) AS n_docs, count(DISTINCT scrap_url) AS n_urls
FROM crawl_jobs GROUP BY language, status
"""

LEDGER_FILE_RECONCILIATION_SQL = """
WITH l AS (SELECT file_name, count(*) AS n_jobs FROM crawl_jobs WHERE file_name IS NOT NULL GROUP BY 1),
s AS (SELECT file_name, count(*) AS n_rows FROM raw_vocab GROUP BY 1)
SELECT coalesce(l.file_name, s.file_name) AS file_name,
       CASE WHEN s.file_name IS NULL THEN 'missing_file' ELSE 'orphan_file' END AS kind,
       coalesce(n_jobs, 0) AS n_jobs, coalesce(n_rows, 0) AS n_rows
FROM l FULL OUTER JOIN s ON l.file_name = s.file_name
WHERE l.file_name IS NULL OR s.file_name IS NULL
"""

DUPLICATE_JOBS_SQL = """
SELECT language, scrap_url, count(*) AS n_docs, list_sort(list(job_id)) AS job_ids,
       list_sort(list(DISTINCT status)) AS statuses, count(DISTINCT status) > 1 AS conflicting
FROM crawl_jobs GROUP BY language, scrap_url HAVING count(*) >= 2
"""

FILE_NAME_COLLISIONS_SQL = """
WITH claims AS (
  SELECT file_name, language, scrap_url, bool_or(from_ledger) AS from_ledger FROM (
    SELECT file_name, language, scrap_url, true AS from_ledger FROM crawl_jobs WHERE file_name IS NOT NULL
    UNION ALL SELECT file_name, language, scrap_url, false FROM raw_vocab) GROUP BY ALL)
SELECT file_name, count(*) AS n_lists, list_sort(list(DISTINCT language)) AS languages,
       bool_or(from_ledger) AS in_ledger
FROM claims GROUP BY file_name HAVING count(*) >= 2
"""

STRANDED_JOBS_SQL = """
SELECT job_id, language, scrap_url, status, created_date,
       CASE WHEN d IS NULL THEN NULL ELSE date_diff('day', d, DATE '2026-12-31')::INT END AS age_days
FROM (SELECT *, try_strptime(created_date, '%Y-%m-%d')::DATE AS d FROM crawl_jobs
      WHERE status IN ('WAITING FOR PROCESSING', 'WAITING FOR AI PROCESSING'))
WHERE d IS NULL OR d < DATE '2026-12-31' OR NOT regexp_full_match(coalesce(created_date, ''), '\\d{4}-\\d{2}-\\d{2}')
"""

NEXT_PENDING_JOBS_SQL = """
SELECT language, row_number() OVER (PARTITION BY language ORDER BY job_id)::INT AS rank, job_id, scrap_url
FROM crawl_jobs WHERE status = 'WAITING FOR SCRAPING'
QUALIFY rank <= 1
"""
