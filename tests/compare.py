"""Order-insensitive comparison of a Spark result with a DuckDB result."""

import math
import os
from datetime import datetime, timezone

import duckdb

TABLES = ["lang_config", "lexicon", "difficulty_model", "crawl_jobs", "raw_vocab", "page_snapshots",
          "corpus_lines", "word_store", "url_list_files", "fetch_failures"]


def duck_rows(tables_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t)}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, datetime):  # Spark gives local times without a zone
        return v.astimezone(timezone.utc).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalise(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same(spark_df, tables_dir, sql):
    columns, expected = duck_rows(tables_dir, sql)
    got = [tuple(r) for r in spark_df.select(*columns).collect()]
    assert len(got) == len(expected)
    assert normalise(got) == normalise(expected)


def plan(df) -> str:
    """The physical plan of ``df``, its last step first."""
    return df._jdf.queryExecution().executedPlan().toString()
