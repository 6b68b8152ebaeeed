"""Jobs that trace where published words come from and what keeps lists from being fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexiforge.operators import difficulty as D
from lexiforge.operators import ledger as L
from lexiforge.operators import vocabulary as voc
from lexiforge.operators.asof import latest_before
from lexiforge.schemas import DEFAULT_HOST, ERROR_SCRAPING, PAGE_NOT_FOUND, STAGED_KEY, WAITING_SCRAPING
from lexiforge.sources.tables import load


def file_jobs(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """(language, scrap_url, file_name, job_id) for distinct staged files: the list's job with that
    file name, else any of the list's, the lowest id first; null if the ledger has none."""
    own = ledger.groupBy("language", "scrap_url", "file_name").agg(F.min("job_id").alias("_own"))
    any_ = ledger.groupBy("language", "scrap_url").agg(F.min("job_id").alias("_any"))
    return (files.join(own, ["language", "scrap_url", "file_name"], "left").join(any_, ["language", "scrap_url"], "left")
            .select("language", "scrap_url", "file_name", F.coalesce("_own", "_any").alias("job_id")))


def stage_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every published word the staging, page snapshot and job that it came from.

    The label depends on the word and its translation alone, so it is found once per pair. Pages and jobs are
    found once per staging of a file. A word whose page or job is missing keeps its row. The words are dealt
    out twice only: with their labels, and with their files."""
    raw = voc.complete_rows(load(spark, tables_dir, "raw_vocab"))
    model = load(spark, tables_dir, "difficulty_model")
    labels = D.label(D.assign(voc.pair_features(raw, load(spark, tables_dir, "lexicon")), model), model)
    rows = raw.repartition("language", "word", "translation").groupBy(*STAGED_KEY).agg(F.max("staged_at").alias("staged_at"))

    stagings = raw.select("language", "scrap_url", "file_name", "staged_at").distinct()
    files = stagings.select("language", "scrap_url", "file_name").distinct()
    pages = load(spark, tables_dir, "page_snapshots").where(F.col("http_status") == 200)
    scraped = latest_before(stagings, pages.select(F.col("url").alias("scrap_url"), F.col("fetched_at").alias("staged_at"), "snapshot_id"),
                            ["scrap_url"], "staged_at", F.col("snapshot_id")).withColumnRenamed("_value", "snapshot_id")
    sources = (stagings.join(scraped, ["scrap_url", "staged_at"], "left")
               .join(file_jobs(files, load(spark, tables_dir, "crawl_jobs")), ["language", "scrap_url", "file_name"], "left"))
    return (rows.join(labels.select("language", "word", "translation", "difficulty"), ["language", "word", "translation"])
            .join(sources, ["language", "scrap_url", "file_name", "staged_at"], "left")
            .select("language", "scrap_url", "file_name", "staged_date", "translation", "word", "category", "difficulty",
                    "staged_at", "snapshot_id", "job_id"))


def fetch_attempts(snapshots: DataFrame, failures: DataFrame) -> DataFrame:
    """(url, at, ok, answered) for each attempt to fetch a page; rows loaded twice count once."""
    fetched = snapshots.select("snapshot_id", "url", F.col("fetched_at").alias("at"), (F.col("http_status") == 200).alias("ok")).distinct()
    failed = failures.select("attempt_id", "url", F.col("attempted_at").alias("at")).distinct()
    return (fetched.select("url", "at", "ok", F.lit(True).alias("answered"))
            .unionByName(failed.select("url", "at", F.lit(False).alias("ok"), F.lit(False).alias("answered"))))


def discovery_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The periods in which a language's index page could not be fetched.

    A gap holds the failures between two successes. Attempts are put in order per index page, and each
    failure takes the last success before it and the next one after it, so late rows fall into their place."""
    index = load(spark, tables_dir, "lang_config").select("language", F.col("crawling_url").alias("url"))
    attempts = fetch_attempts(load(spark, tables_dir, "page_snapshots"), load(spark, tables_dir, "fetch_failures"))
    success = F.when(F.col("ok"), F.col("at"))
    # At equal times the success comes first.
    onwards = Window.partitionBy("language").orderBy("at", F.desc("ok"))
    backwards = Window.partitionBy("language").orderBy(F.desc("at"), "ok")
    failures = (attempts.join(F.broadcast(index), "url")
                .withColumn("last_success_at", F.last(success, ignorenulls=True).over(onwards.rowsBetween(Window.unboundedPreceding, 0)))
                .withColumn("next_success_at", F.last(success, ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, 0)))
                .where(~F.col("ok")))
    return (failures.groupBy("language", "last_success_at", "next_success_at")
            .agg(F.min("at").alias("first_failed_at"), F.max("at").alias("last_failed_at"), F.count("*").alias("n_failed"),
                 F.count_if(~F.col("answered")).alias("n_no_response"))
            .select("language", "last_success_at", "first_failed_at", "last_failed_at", "next_success_at", "n_failed", "n_no_response"))


def pages_to_fetch(spark: SparkSession, tables_dir: str, as_of: str = "2026-12-31 00:00:00", index_days: int = 30,
                   host: str = DEFAULT_HOST) -> DataFrame:
    """The pages that discovery or a queued list can't go on without, with their failed attempts since the last success.

    An index page is due when it wasn't fetched in the last ``index_days`` days before ``as_of``, a list
    page when its job waits or failed for want of the page alone."""
    languages = F.broadcast(load(spark, tables_dir, "lang_config"))
    snapshots = load(spark, tables_dir, "page_snapshots")
    fresh = snapshots.where((F.col("http_status") == 200) & (F.col("fetched_at") > F.lit(as_of).cast("timestamp") - F.expr(f"interval {int(index_days)} days")))
    index = languages.select(F.col("crawling_url").alias("url")).distinct().join(fresh, "url", "left_anti")
    jobs = load(spark, tables_dir, "crawl_jobs").where(F.col("status").isin(WAITING_SCRAPING, ERROR_SCRAPING))
    lists = (L.validate(jobs.select("language", "scrap_url").distinct(), languages, snapshots, host)
             .where(F.col("reason") == PAGE_NOT_FOUND).select(F.col("scrap_url").alias("url")))
    due = (index.select("url", F.lit("index").alias("kind")).unionByName(lists.select("url", F.lit("list").alias("kind")))
           .groupBy("url").agg(F.min("kind").alias("kind")))

    attempts = fetch_attempts(snapshots, load(spark, tables_dir, "fetch_failures")).join(due, "url", "left_semi")
    successes = attempts.where("ok").groupBy("url").agg(F.max("at").alias("_success"))
    failed = (attempts.where("NOT ok").join(successes, "url", "left").where(F.col("_success").isNull() | (F.col("at") > F.col("_success")))
              .groupBy("url").agg(F.count("*").alias("n_failed"), F.max("at").alias("last_failed_at")))
    return due.join(failed, "url", "left").select("url", "kind", _count("n_failed"), "last_failed_at")


def _count(column: str) -> Column:
    return F.coalesce(column, F.lit(0)).cast("long").alias(column)


# Reference SQL (DuckDB).
_ATTEMPTS = """
a AS (SELECT DISTINCT snapshot_id AS id, url, fetched_at AS tried_at, http_status = 200 AS ok, true AS answered FROM page_snapshots
      UNION ALL SELECT DISTINCT attempt_id, url, attempted_at, false, false FROM fetch_failures)"""

DISCOVERY_GAPS_SQL = f"""
WITH {_ATTEMPTS},
f AS (SELECT c.language, a.*, (SELECT max(s.tried_at) FROM a s WHERE s.ok AND s.url = a.url AND s.tried_at <= a.tried_at) AS last_success_at,
             (SELECT min(s.tried_at) FROM a s WHERE s.ok AND s.url = a.url AND s.tried_at > a.tried_at) AS next_success_at
      FROM a JOIN lang_config c ON c.crawling_url = a.url WHERE NOT a.ok)
SELECT language, last_success_at, min(tried_at) AS first_failed_at, max(tried_at) AS last_failed_at, min(next_success_at) AS next_success_at,
       count(*) AS n_failed, count(*) FILTER (WHERE NOT answered) AS n_no_response
FROM f GROUP BY language, last_success_at
"""

PAGES_TO_FETCH_SQL = f"""
WITH {_ATTEMPTS},
i AS (SELECT DISTINCT crawling_url AS url FROM lang_config WHERE crawling_url NOT IN
        (SELECT url FROM page_snapshots WHERE http_status = 200 AND fetched_at > TIMESTAMP '2026-12-31' - INTERVAL 30 DAY)),
l AS (SELECT DISTINCT scrap_url AS url FROM crawl_jobs
      WHERE status IN ('WAITING FOR SCRAPING', 'ERROR WHILE SCRAPING') AND language IN (SELECT language FROM lang_config)
        AND regexp_matches(scrap_url, '^https?://vocab-lists\\.example\\.com/')
        AND regexp_extract(regexp_replace(regexp_extract(scrap_url, '^https?://[^/?#]*([^?#]*)', 1), ';[^/]*$', ''), '([^/]+)/*$', 1) NOT IN ('', '-pdf')
        AND scrap_url NOT IN (SELECT url FROM page_snapshots WHERE http_status = 200)),
d AS (SELECT url, 'index' AS kind FROM i UNION ALL SELECT url, 'list' FROM l WHERE url NOT IN (SELECT url FROM i))
SELECT d.url, d.kind, count(a.id) AS n_failed, max(a.tried_at) AS last_failed_at
FROM d LEFT JOIN a ON a.url = d.url AND NOT a.ok
  AND a.tried_at > coalesce((SELECT max(s.tried_at) FROM a s WHERE s.ok AND s.url = d.url), TIMESTAMP '1900-01-01')
GROUP BY d.url, d.kind
"""

STAGE_LINEAGE_SQL = """
WITH w AS (SELECT language, scrap_url, file_name, staged_date, translation, word, category, max(staged_at) AS staged_at
           FROM raw_vocab WHERE word <> '' AND translation <> '' AND category <> ''
             AND language IN (SELECT language FROM difficulty_model) GROUP BY ALL),
f AS (SELECT DISTINCT language, scrap_url, file_name, staged_at FROM w),
s AS (SELECT f.*, (SELECT arg_max(snapshot_id, (fetched_at, snapshot_id)) FROM page_snapshots p
                   WHERE p.url = f.scrap_url AND p.http_status = 200 AND p.fetched_at <= f.staged_at) AS snapshot_id,
             (SELECT arg_min(job_id, (coalesce(j.file_name = f.file_name, false)::INT * -1, job_id)) FROM crawl_jobs j
              WHERE j.language = f.language AND j.scrap_url = f.scrap_url) AS job_id FROM f)
SELECT w.*, s.snapshot_id, s.job_id FROM w JOIN s USING (language, scrap_url, file_name, staged_at)
"""
