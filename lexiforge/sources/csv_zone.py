"""The raw zone as CSV files with language-named columns.

Files are written per language under ``language=<l>/category=<c>/staged_date=<d>``
with a header ``pos, scrap_url, file_name, staged_at, <translation column>,
<word column>, category`` (the column names come from the language config, for
example french and german). Every value survives the round trip: quotes are
doubled, whitespace is not trimmed, cells may hold commas and newlines, and NULL
(an unquoted empty field) stays distinct from the empty string (a quoted one).
Reading uses a declared schema, never inference, and takes language and date
from the folder names (category is also a file column, so it is read from the
file and an empty category is not lost to the folder name).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
    "lineSep": "\n",
}

# On read, a quoted empty field becomes this marker (it holds NUL characters, which
# never occur in page text) and is mapped back to '', while an unquoted empty field
# stays NULL.
EMPTY_MARKER = "\u0000empty\u0000"

READ_OPTIONS = dict(CSV_OPTIONS, multiLine="true", emptyValue=EMPTY_MARKER, mode="FAILFAST",
                    recursiveFileLookup="true", pathGlobFilter="*.csv")


def _unmark(column: str):
    c = F.col(column)
    return F.when(c == F.lit(EMPTY_MARKER), F.lit("")).otherwise(c)


def file_schema(trans_name: str, base_name: str) -> T.StructType:
    return T.StructType([
        T.StructField("pos", T.IntegerType()),
        T.StructField("scrap_url", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("staged_at", T.TimestampType()),
        T.StructField(trans_name, T.StringType()),
        T.StructField(base_name, T.StringType()),
        T.StructField("category", T.StringType()),
    ])


def write_raw_csv(raw: DataFrame, languages: DataFrame, zone: str) -> None:
    """Write raw rows, one folder per (language, category, staged_date); a partition
    written again replaces the previous files of that partition only.

    The loop runs over the configured languages (a handful of config rows), each
    a distributed write with its own header names. Rows of other languages have no
    column names to be written under, so they are an error."""
    unknown = raw.join(F.broadcast(languages), "language", "left_anti").select("language").first()
    if unknown:
        raise ValueError(f"language {unknown['language']!r} is not configured")
    for row in languages.select("language", "base_name_col", "trans_name_col").collect():
        rows = raw.where(F.col("language") == row["language"]).select(
            "pos", "scrap_url", "file_name", "staged_at",
            F.col("translation").alias(row["trans_name_col"]), F.col("word").alias(row["base_name_col"]),
            "category", F.col("category").alias("category_dir"), "staged_date")
        # Each folder's rows come together first; otherwise every task would write a small file to every folder.
        (rows.hint("rebalance", "category_dir", "staged_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").options(**CSV_OPTIONS)
         .partitionBy("category_dir", "staged_date").csv(f"{zone}/language={row['language']}"))


def read_raw_csv(spark: SparkSession, languages: DataFrame, zone: str) -> DataFrame:
    """Read the zone back with the declared schema, mapping the language-named
    columns to translation and word."""
    frames = []
    for row in languages.select("language", "base_name_col", "trans_name_col").collect():
        schema = file_schema(row["trans_name_col"], row["base_name_col"])
        df = (spark.read.schema(schema).options(**READ_OPTIONS).csv(f"{zone}/language={row['language']}")
              .withColumn("_path", F.col("_metadata.file_path")))
        frames.append(df.select(
            F.lit(row["language"]).alias("language"), _unmark("scrap_url").alias("scrap_url"),
            _unmark("file_name").alias("file_name"),
            F.to_date(F.regexp_extract("_path", r"/staged_date=(\d{4}-\d{2}-\d{2})/", 1)).alias("staged_date"),
            "staged_at", "pos", _unmark(row["trans_name_col"]).alias("translation"),
            _unmark(row["base_name_col"]).alias("word"), _unmark("category").alias("category")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
