"""Write web pages as WARC archives and read archives back, in parallel and without an index.

Writing: one record per page. Equal payloads are stored once, as the ``response`` of the page
with the smallest id; the others are ``revisit`` records that refer to it. Records are lines of
Spark's text writer with the record end as the line separator, so archives go to any file system
Spark can write, and a lost task is simply written again.

Reading: an archive is split among tasks wherever its blocks end, and a task looks for the bytes
that begin a record. Payloads may hold the same bytes, so every hit is only a candidate. Each
candidate states where its successor must start, from the length in its header. Only the first
byte of a file surely begins a record: starting there, pointer jumping follows the chain in a
logarithmic number of rounds, and the candidates that it never reaches are payload.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexiforge.llm.common import materialise, read_table
from lexiforge.session import run_folder

MAGIC = "WARC/1.0\r\n"
HEADER_END = "\r\n\r\n"
RECORD_END = "\r\n\r\n"
HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
DATE = "1970-01-01T00:00:00Z"


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where ``value`` is worked out once, however often ``use`` names it."""
    return F.transform(F.array(value), lambda x: use(x))[0]


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 digest in upper-case base 32: five hex digits make four characters."""
    digits = once(F.sha1(payload.cast("binary")), lambda digest: F.concat(*[
        F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]))
    return F.translate(F.upper(digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def record_id(page_id: Column) -> Column:
    """A record's name, which follows from its page id."""
    h = F.md5(F.coalesce(page_id.cast("string"), F.lit("none")))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(h, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))


def field(name: str, value: Column) -> Column:
    """A header line; nothing if the value is null. Line breaks in it are percent-encoded."""
    safe = F.replace(F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), safe, F.lit("\r\n")), F.lit(""))


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0, date: str = DATE) -> None:
    """Write ``pages`` (page_id, url, html) as WARC files in the new folder ``path``.

    A null html is an empty payload, a null url leaves out the target, and a null page id counts
    as the largest. Payloads under ``min_revisit_bytes`` are always stored. Rows that share both
    id and payload are all responses.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("payload"), base32_sha1(payload).alias("digest"))
    copies = (rows.filter(F.octet_length("payload") >= min_revisit_bytes)
              .groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1"))
    # Written first, so that Spark knows its size and moves the pages only if it is large.
    copies = materialise(copies.select("digest", "first"), "warc-copies")
    known = rows.join(copies, "digest", "left").withColumn(
        "revisits", F.coalesce(F.col("first") != F.col("page_id"), F.col("first").isNotNull() & F.col("page_id").isNull()))
    block = F.when(F.col("revisits"), F.lit(HTTP_HEADER)).otherwise(F.concat(F.lit(HTTP_HEADER), "payload"))
    record = F.concat(
        F.lit(MAGIC), field("WARC-Type", F.when(F.col("revisits"), "revisit").otherwise("response")),
        field("WARC-Record-ID", record_id(F.col("page_id"))), field("WARC-Date", F.lit(date)),
        field("WARC-Target-URI", F.col("url")), field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        field("WARC-Refers-To", F.when(F.col("revisits"), record_id(F.col("first")))),
        field("WARC-Profile", F.when(F.col("revisits"), F.lit("http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"))),
        field("X-Page-ID", F.col("page_id").cast("string")), field("Content-Type", F.lit("application/http; msgtype=response")),
        field("Content-Length", F.octet_length("block").cast("string")), F.lit("\r\n"), "block")
    known.withColumn("block", block).select(record.alias("value")).write.option("lineSep", RECORD_END).text(path)


def record_parts(text: Column) -> tuple[Column, Column]:
    """Header and payload of a record's text, which ends with the record end."""
    header = F.substring_index(text, HEADER_END, 1)
    block = once(F.length(header), lambda size: F.substring(
        text, size + len(HEADER_END) + 1, F.length(text) - size - len(HEADER_END + RECORD_END)))
    return header, once(block, lambda block: F.substring(block, F.instr(block, HEADER_END) + len(HEADER_END), F.length(block)))


def scan(spark: SparkSession, path: str) -> DataFrame:
    """``(file, part, place, value)``: the archives cut at the magic bytes. ``part`` is where the
    file's block starts and ``place`` orders the pieces in it."""
    return spark.read.option("lineSep", MAGIC).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("place"), "value")


def candidates(spark: SparkSession, path: str, keep: Callable[[Column], Column]) -> DataFrame:
    """``(file, start, step, mark, next, header, kept)``: every place where a record may begin.

    ``next`` is where its successor must begin, null if what follows is no header. If the next
    candidate is right there, ``header`` and ``kept`` (what ``keep`` makes of the payload) are set.
    ``step`` and ``mark``, the length and a hash, tell the pieces of a file apart by what they hold.
    Offsets are running sums of lengths: inside a block of a file, and over its blocks.
    """
    header = F.substring_index("value", HEADER_END, 1)
    size = F.regexp_extract(header, r"(?:^|\r\n)Content-Length: ([0-9]{1,18})(?:\r\n|$)", 1)
    long = lambda c: c.cast("long")
    length = F.when((size != "") & (F.octet_length(header) < F.octet_length("value")),
                    long(F.octet_length(header)) + len(HEADER_END) + long(size) + len(RECORD_END))
    fits = F.coalesce(length == F.octet_length("value"), F.lit(False))
    pieces = materialise(scan(spark, path).select(
        "file", "part", "place", F.xxhash64("value").alias("mark"), long(F.octet_length("value") + len(MAGIC)).alias("step"), length.alias("length"),
        F.when(fits, header).alias("header"), F.when(fits, once(record_parts(F.col("value"))[1], keep)).alias("kept")), "warc-pieces")
    parts = pieces.groupBy("file", "part").agg(F.sum("step").alias("all"))
    before = F.sum("all").over(Window.partitionBy("file").orderBy("part")) - F.col("all")
    inside = F.sum("step").over(Window.partitionBy("file", "part").orderBy("place"))
    start = F.col("before") + F.col("inside") - F.col("step") - len(MAGIC)
    return (pieces.withColumn("inside", inside).join(parts.select("file", "part", before.alias("before")), ["file", "part"])
            .withColumn("start", start).filter("start >= 0")  # the first piece of a file stands before its first record
            .select("file", "start", "step", "mark", (F.col("start") + len(MAGIC) + F.col("length")).alias("next"), "header", "kept"))


def reachable(links: DataFrame) -> DataFrame:
    """``(file, start)`` of the candidates on the chain from the start of each file.

    Each round doubles what is known: if the first 2^k records of a chain are reached and every
    candidate knows the one 2^k further on, the next 2^k follow at once.
    """
    starts = links.select("file", F.col("start").alias("next"))
    jumps = materialise(links.select("file", "start", "next").join(starts, ["file", "next"]), "warc-jumps")  # to candidates only
    reached = links.filter("start = 0").select("file", "start")
    longest = links.groupBy("file").count().agg(F.max("count")).first()[0] or 1
    for _ in range(math.ceil(math.log2(longest))):
        further = jumps.join(reached, ["file", "start"]).select("file", F.col("next").alias("start"))
        reached = materialise(reached.union(further), "warc-reached")
        beyond = jumps.select("file", F.col("start").alias("next"), F.col("next").alias("beyond"))
        jumps = materialise(jumps.join(beyond, ["file", "next"]).select("file", "start", F.col("beyond").alias("next")), "warc-jumps")
    return reached


def read_archives(spark: SparkSession, path: str, keep: Callable[[Column], Column] = lambda payload: payload) -> DataFrame:
    """``(header, kept)`` of every record under ``path``; ``keep`` says what to keep of a payload.

    A record that the end of its file cuts off gives the payload that is left. An archive without
    records gives no rows.
    """
    found = materialise(candidates(spark, path, keep), "warc-candidates")
    known = found.join(reachable(found).withColumn("reached", F.lit(True)), ["file", "start"], "left")
    # False starts cut some records in pieces. Fetch those again and join them up. A second scan may split
    # the files elsewhere, so pieces are known by what they hold, and one of equal pieces stands for all.
    owner = F.last(F.when(F.col("reached"), F.col("start")), ignorenulls=True).over(Window.partitionBy("file").orderBy("start"))
    cut = (known.select("file", "step", "mark", "start", "reached", F.col("header").isNull().alias("open")).withColumn("owner", owner)
           .filter("owner is not null and (open or reached is null)").select("file", "step", "mark", "start", "owner"))
    cut, named = materialise(cut, "warc-cut"), ["file", "step", "mark"]
    again = scan(spark, path).select("file", (F.octet_length("value") + len(MAGIC)).cast("long").alias("step"), F.xxhash64("value").alias("mark"), "value")
    pieces = again.join(cut.select(*named).distinct(), named).dropDuplicates(named).join(cut, named)
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("start", "value"))), lambda x: x["value"]), MAGIC)
    header, payload = record_parts(F.col("text"))
    glued = pieces.groupBy("file", "owner").agg(text.alias("text")).select(header.alias("header"), once(payload, keep).alias("kept"))
    return known.filter("reached and header is not null").select("header", "kept").union(glued)


def header_field(name: str) -> Column:
    return F.nullif(F.regexp_extract("header", rf"(?:^|\r\n){name}: ([^\r]*)", 1), F.lit(""))


def archive_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to archives, read them back, and tell how each page is stored.

    A revisit has no payload of its own; its length is that of the response it refers to.
    """
    path = f"{run_folder(spark, 'warc')}/archives"
    write_archives(read_table(spark, tables_dir, "pages"), path)
    told = lambda payload: F.struct(F.octet_length(payload).cast("long").alias("bytes"), base32_sha1(payload).alias("digest"))
    records = materialise(read_archives(spark, path, told).select(
        header_field("X-Page-ID").cast("long").alias("page_id"), header_field("WARC-Type").alias("record_type"),
        header_field("WARC-Record-ID").alias("record_id"), header_field("WARC-Refers-To").alias("refers_to_record"),
        header_field("WARC-Target-URI").alias("url"), header_field("WARC-Payload-Digest").alias("stated_digest"), "kept"), "warc-records")
    responses = records.filter("record_type = 'response'").select(
        "page_id", F.col("kept.bytes").alias("payload_bytes"), F.col("kept.digest").alias("payload_digest"), "record_type",
        F.lit(None).cast("long").alias("refers_to"), "url")
    originals = responses.select(record_id(F.col("page_id")).alias("refers_to_record"), F.col("page_id").alias("refers_to"),
                                 "payload_bytes", "payload_digest").dropDuplicates(["refers_to_record", "payload_digest"])
    revisits = records.filter("record_type = 'revisit'").withColumn("payload_digest", F.substring_index("stated_digest", ":", -1))
    return responses.unionByName(revisits.join(originals, ["refers_to_record", "payload_digest"]).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"))
