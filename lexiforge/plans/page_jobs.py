"""Jobs over fetched pages: link and word-pair extraction, discovery and scraping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiforge.functions import urls
from lexiforge.functions.html import links_column, pairs_column
from lexiforge.operators import ledger as L
from lexiforge.schemas import (DEFAULT_HOST, DEFAULT_PREFIX, ERROR_SCRAPING, LEDGER_COLUMNS, WAITING_PROCESSING,
                               WAITING_SCRAPING)
from lexiforge.session import run_folder
from lexiforge.sources.tables import load
from lexiforge.sources.zones import write_version, write_zone


def ok_pages(snapshots: DataFrame) -> DataFrame:
    """One row per snapshot_id with status 200 and a body (repeated rows are copies)."""
    return (snapshots.where((F.col("http_status") == 200) & F.col("html").isNotNull())
            .dropDuplicates(["snapshot_id"]))


def page_links(pages: DataFrame, container: str = "ol", item: str = "li") -> tuple[DataFrame, DataFrame]:
    """(links: snapshot_id, url, pos, href; report: snapshot_id, url, n_links,
    items_without_link)."""
    parsed = pages.select("snapshot_id", "url", links_column(F.col("html"), container, item).alias("_l"))
    parsed = parsed.cache()
    links = (parsed.select("snapshot_id", "url", F.posexplode("_l.links").alias("pos", "href"))
             .withColumn("pos", F.col("pos").cast("int")))
    report = parsed.select("snapshot_id", "url", F.size("_l.links").alias("n_links"),
                           F.col("_l.items_without_link").alias("items_without_link"))
    return links, report


def page_pairs(pages: DataFrame, keep: list[str] | None = None, use_both: bool = False) -> tuple[DataFrame, DataFrame]:
    """(pairs: keep + pos, translation, word; report: keep + skipped-row counts). With ``use_both``
    the parsed pages are cached, so that reading both tables parses them once."""
    keep = keep or ["snapshot_id", "url"]
    parsed = pages.select(*keep, pairs_column(F.col("html")).alias("_p"))
    parsed = parsed.cache() if use_both else parsed
    pairs = (parsed.select(*keep, F.posexplode("_p.pairs").alias("pos", "_pair"))
             .select(*keep, F.col("pos").cast("int").alias("pos"),
                     F.col("_pair.translation").alias("translation"), F.col("_pair.word").alias("word")))
    report = parsed.select(
        *keep, F.size("_p.pairs").alias("n_pairs"),
        F.size(F.filter("_p.skipped", lambda r: r == "no_td")).alias("no_td"),
        F.size(F.filter("_p.skipped", lambda r: r == "no_align")).alias("no_align"),
        F.size(F.filter("_p.skipped", lambda r: r == "one_cell")).alias("one_cell"))
    return pairs, report


def extract_index_links(spark: SparkSession, tables_dir: str, container: str = "ol", item: str = "li",
                        out_dir: str | None = None) -> DataFrame:
    """Links of the items of the first container of every fetched page, in order;
    items without a link are reported per page."""
    pages = ok_pages(load(spark, tables_dir, "page_snapshots"))
    links, report = page_links(pages, container, item)
    out = out_dir or run_folder(spark, "extract_index_links")
    report.write.mode("overwrite").parquet(f"{out}/items_without_link")
    return links


def extract_word_pairs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """(translation, word) rows of the first table of every fetched page; skipped
    rows are reported per page."""
    pages = ok_pages(load(spark, tables_dir, "page_snapshots"))
    pairs, report = page_pairs(pages, use_both=True)
    out = out_dir or run_folder(spark, "extract_word_pairs")
    report.write.mode("overwrite").parquet(f"{out}/skipped_rows")
    return pairs.select("snapshot_id", "url", "pos", "translation", "word")


def index_links(languages: DataFrame, snapshots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(links: language, scrap_url, pos; report) of the latest status-200 snapshot of each
    configured language's index page."""
    wanted = languages.select("language", F.col("crawling_url").alias("url"))
    best = L.latest_ok_snapshots(snapshots, wanted).where(F.col("html").isNotNull())
    index = wanted.join(best, "url", "left")
    links, _ = page_links(best.select("snapshot_id", "url", "html"))  # languages may share an index page
    by_language = index.select("language", "snapshot_id").join(links, "snapshot_id", "left")
    found = by_language.where(F.col("href").isNotNull()).select(
        "language", F.col("href").alias("scrap_url"), "pos")
    report = by_language.groupBy("language").agg(
        F.max("snapshot_id").alias("snapshot_id"), F.count("href").alias("n_links"))
    report = report.withColumn(
        "outcome", F.when(F.col("snapshot_id").isNull(), F.lit("no_index_snapshot"))
        .when(F.col("n_links") == 0, F.lit("no_links")).otherwise(F.lit("reseeded")))
    return found, report


def discover(ledger: DataFrame, languages: DataFrame, snapshots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(new ledger, report). Each language with links on its index page gets a new queue:
    one waiting job per link; every other language is left as it is."""
    found, report = index_links(languages, snapshots)
    return L.reseed(ledger, found), report


def discover_list_urls(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each configured language's queue rebuilt from its latest index page; written
    as a new ledger version, with a report of languages left unchanged."""
    ledger = load(spark, tables_dir, "crawl_jobs").select(*LEDGER_COLUMNS)
    languages = F.broadcast(load(spark, tables_dir, "lang_config"))
    snapshots = load(spark, tables_dir, "page_snapshots")
    new_ledger, report = discover(ledger, languages, snapshots)
    out = out_dir or run_folder(spark, "discover_list_urls")
    report.write.mode("overwrite").parquet(f"{out}/report")
    return write_version(new_ledger, f"{out}/ledger")


RAW_OUTPUT = ["language", "scrap_url", "pos", "translation", "word", "category", "file_name"]


def scrape(ledger: DataFrame, languages: DataFrame, snapshots: DataFrame, run_date: str,
           prefix: str = DEFAULT_PREFIX, host: str = DEFAULT_HOST):
    """(raw rows, checked jobs, new ledger) for every job waiting for scraping."""
    jobs = ledger.where(F.col("status") == WAITING_SCRAPING).select("language", "scrap_url").distinct()
    checked = L.validate(jobs, languages, snapshots, host)
    checked = checked.withColumn(
        "file_name", F.when(F.col("reason").isNull(), urls.staged_file_name("category", run_date, prefix)))
    passing = checked.where(F.col("reason").isNull()).select("language", "scrap_url", "category", "file_name")
    pages = L.latest_ok_snapshots(snapshots, passing.select(F.col("scrap_url").alias("url"))).withColumnRenamed("url", "scrap_url")
    to_parse = passing.join(pages, "scrap_url").select("language", "scrap_url", "category", "file_name", "html")
    rows, _ = page_pairs(to_parse, ["language", "scrap_url", "category", "file_name"])
    rows = rows.select(*RAW_OUTPUT)

    outcome = checked.select(
        "language", "scrap_url", "file_name",
        F.when(F.col("reason").isNull(), F.lit(WAITING_PROCESSING)).otherwise(F.lit(ERROR_SCRAPING)).alias("_new"))
    joined = ledger.join(outcome, ["language", "scrap_url"], "left")
    hit = (F.col("status") == WAITING_SCRAPING) & F.col("_new").isNotNull()
    passed = hit & (F.col("_new") == WAITING_PROCESSING)
    new_ledger = joined.select(
        "job_id", "language", "scrap_url",
        F.when(hit, F.col("_new")).otherwise(F.col("status")).alias("status"),
        F.when(passed, outcome["file_name"]).otherwise(ledger["file_name"]).alias("file_name"),
        F.when(passed, F.lit(run_date)).otherwise(F.col("created_date")).alias("created_date"))
    return rows, checked, new_ledger


def scrape_vocabulary(spark: SparkSession, tables_dir: str, run_date: str = "2026-06-01",
                      prefix: str = DEFAULT_PREFIX, out_dir: str | None = None) -> DataFrame:
    """Scrape every waiting job: raw rows go to the raw zone (by language, category
    and date), rejected jobs to a rejects table, and only then the new ledger is
    written, with passing jobs waiting for processing and rejected ones in error."""
    ledger = load(spark, tables_dir, "crawl_jobs").select(*LEDGER_COLUMNS)
    languages = F.broadcast(load(spark, tables_dir, "lang_config"))
    snapshots = load(spark, tables_dir, "page_snapshots")
    rows, checked, new_ledger = scrape(ledger, languages, snapshots, run_date, prefix)
    out = out_dir or run_folder(spark, "scrape_vocabulary")
    written = write_zone(rows.withColumn("staged_date", F.to_date(F.lit(run_date))), f"{out}/raw-data",
                         ["language", "category", "staged_date"])
    checked.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{out}/rejects")
    write_version(new_ledger, f"{out}/ledger")
    return written.select(*RAW_OUTPUT)
