"""Quality rules whose limits follow the data of each language and source.

A fixed cutoff that suits one source rejects half of another. Here every document is
described by a few ratios, a quantile sketch of each ratio is kept per language and
source, and a document is rejected when a ratio lies far outside the middle half of its
own group.

The sketch counts values in logarithmic buckets (a relative error of at most 2%). Two
sketches merge by adding their counts, so they are built with partial aggregation, a
source with few documents falls back to the merged sketch of its language, a rare language
to that of the whole corpus, and reruns give the same limits.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from lexiforge.llm.common import materialise, read_table

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW_WORDS = 8

#: A group needs this many documents for limits of its own.
MIN_GROUP_DOCS = 100
#: A value may lie this many times the group's spread outside the middle half.
SPREADS = 6.0
#: The least spread of each ratio: groups often agree on one value (no symbols at all), and a
#: single symbol is no reason to reject a document.
LEAST_SPREAD = {
    "symbols_per_word": 0.02,
    "chars_per_word": 0.15,
    "duplicate_line_share": 0.1,
    "repeat_word_share": 0.05,
    "upper_case_share": 0.04,
}

GAMMA = 1.02 / 0.98
SMALLEST = 1e-4

FACTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper"]


def count_repeat_words(words: list[bytes]) -> int:
    """Words covered by ``WINDOW_WORDS``-word windows that occur at least twice."""
    n = len(words) - WINDOW_WORDS + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(n, np.uint64)
    for i in range(WINDOW_WORDS):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + n]
    ordered = np.sort(windows)
    repeated = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(repeated):
        return 0
    starts = np.flatnonzero(np.isin(windows, repeated))
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + WINDOW_WORDS, -1)
    return int((np.cumsum(edges) > 0).sum())


def text_facts(text: str | None) -> tuple[int, ...]:
    """The counts named in ``FACTS``, over the whole text."""
    text = text or ""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()  # on the six ASCII white-space characters
    lines = [line for line in raw.split(b"\n") if line and not line.isspace()]
    return (
        len(words),
        len(text) - sum(map(text.count, " \t\n\v\f\r")),
        sum(map(raw.count, b"#*$%&|<>")),
        len(lines) - len(set(lines)),
        count_repeat_words(words),
        len(lines),
        sum(map(raw.count, range(65, 91))),
    )


@F.pandas_udf(StructType([StructField(name, LongType()) for name in FACTS]))
def facts_of(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([text_facts(t) for t in texts], columns=FACTS)


# Else Spark copies the function into every filter on the facts and reads each text once more for it.
facts_of = facts_of.asNondeterministic()


def ratios(facts: str) -> dict[str, Column]:
    """The ratios that the limits apply to, from a struct column of facts."""
    get = lambda name: F.col(f"{facts}.{name}")
    per = lambda part, whole: get(part) / F.greatest(get(whole), F.lit(1))
    return {
        "symbols_per_word": per("n_symbols", "n_words"),
        "chars_per_word": per("word_chars", "n_words"),
        "duplicate_line_share": per("n_dup_lines", "n_lines"),
        "repeat_word_share": per("n_repeat_words", "n_words"),
        "upper_case_share": per("n_upper", "word_chars"),
    }


def base_failed(facts: str) -> Column:
    n = F.col(f"{facts}.n_words")
    return (n < MIN_WORDS) | (100 * F.col(f"{facts}.n_repeat_words") > MAX_REPEAT_PERCENT * n)


def sketches(described: DataFrame, facts: str, groups: list[str]) -> DataFrame:
    """Quantile sketches: ``(*groups, ratio, bucket, n)``, counting the documents that pass
    the base rules. Add ``n`` over any of the groups to merge sketches."""
    pairs = F.create_map(*chain.from_iterable((F.lit(k), v) for k, v in ratios(facts).items()))
    bucket = F.when(F.col("value") > SMALLEST, F.ceil(F.log("value") / F.log(F.lit(GAMMA)))).cast("int")
    return (described.filter(~base_failed(facts))
            .select(*groups, F.explode(pairs).alias("ratio", "value"))
            .groupBy(*groups, "ratio", bucket.alias("bucket")).agg(F.count("*").alias("n")))


def limits(sketch: DataFrame, groups: list[str], min_docs: int = MIN_GROUP_DOCS) -> DataFrame:
    """``(*groups, limits)``: a map from each ratio to its lowest and highest accepted value.

    Each group uses the finest merged sketch with at least ``min_docs`` documents: its own,
    then that of its leading columns, and at last the whole corpus, whatever its size.
    """
    levels = None
    value = F.when(F.col("bucket").isNull(), 0.0).otherwise(2 * F.pow(F.lit(GAMMA), F.col("bucket")) / (GAMMA + 1))
    for depth in range(len(groups), -1, -1):
        keys = groups[:depth]
        merged = sketch.groupBy(*keys, "ratio", "bucket").agg(F.sum("n").alias("n"))
        whole = Window.partitionBy(*keys, "ratio")
        ranked = merged.select(
            *keys, "ratio", value.alias("value"), F.sum("n").over(whole).alias("total"),
            F.sum("n").over(whole.orderBy(F.col("bucket").asc_nulls_first())).alias("upto"))
        at = lambda q: F.min(F.when(F.col("upto") >= q * F.col("total"), F.col("value")))
        quartiles = (ranked.groupBy(*keys, "ratio")
                     .agg(at(0.25).alias("low"), at(0.5).alias("mid"), at(0.75).alias("high"),
                          F.first("total").alias("total")))
        level = (quartiles.filter(F.col("total") >= (min_docs if depth else 0))
                 .groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct(
                     "ratio", F.struct("low", "mid", "high")))).alias(f"at{depth}")))
        if levels is None:
            levels = sketch.select(*groups).distinct()
        wanted = levels.alias("g")
        found = level.alias("l")
        same = F.lit(True)
        for key in keys:
            same = same & F.col(f"g.{key}").eqNullSafe(F.col(f"l.{key}"))
        levels = wanted.join(found, same, "left").select("g.*", f"l.at{depth}")
    chosen = F.coalesce(*[F.col(f"at{d}") for d in range(len(groups), -1, -1)])
    return levels.select(*groups, F.struct(*[accepted(chosen, r, s).alias(r) for r, s in LEAST_SPREAD.items()]).alias("limits"))


def accepted(quartiles: Column, ratio: str, least: float) -> Column:
    """The accepted range of one ratio, from its quartiles."""
    q = quartiles[ratio]
    low, mid, high = q["low"], q["mid"], q["high"]
    reach = lambda spread: SPREADS * F.greatest(spread, F.lit(least))
    return F.struct((low - reach(mid - low)).alias("low"), (high + reach(high - mid)).alias("high"))


def within(limits_column: str, facts: str) -> Column:
    """Whether every ratio lies in its range; true where a group has no limits at all."""
    ok = F.lit(True)
    for ratio, value in ratios(facts).items():
        span = F.col(f"{limits_column}.{ratio}")
        ok = ok & F.coalesce(value.between(span["low"], span["high"]), F.lit(True))
    return ok


def judge(described: DataFrame, facts: str, groups: list[str]) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to rows that already carry their facts."""
    table = materialise(limits(materialise(sketches(described, facts, groups), "quality-sketches"), groups),
                        "quality-limits")
    same = F.lit(True)
    for key in groups:
        same = same & F.col(f"d.{key}").eqNullSafe(F.col(f"l.{key}"))
    failed = base_failed(f"d.{facts}")
    return (described.alias("d").join(table.alias("l"), same, "left")
            .select("d.*", failed.alias("base_failed"), (~failed & within("l.limits", f"d.{facts}")).alias("kept")))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with the columns they came with.

    Needs the columns text, lang and source; any of them may be null (null languages and
    sources form groups of their own, a null text fails the base rules). Other columns may
    have any name. Repeated rows are judged alike; an empty table gives an empty table.
    """
    described = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs["lang"].alias("lang"),
                            docs["source"].alias("source"), facts_of(docs["text"]).alias("facts"))
    return judge(described, "facts", ["lang", "source"]).filter("kept").select("row.*")


def adaptive_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every document: its counts, the base rules and the adaptive limits."""
    docs = read_table(spark, tables_dir, "documents")
    described = materialise(docs.select("doc_id", "lang", "source", facts_of("text").alias("facts")), "quality-facts")
    return judge(described, "facts", ["lang", "source"]).select(
        "doc_id", *[f"facts.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        "base_failed", "kept", "lang", "source")
