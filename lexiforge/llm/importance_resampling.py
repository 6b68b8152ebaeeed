"""Resampling a corpus towards a target distribution.

Words and runs of words are hashed into a fixed number of buckets. How much more often a bucket occurs
in the target texts than in the corpus gives its gain, and a document's weight is the mean gain of its
features. Gumbel noise from a hash of the document's id turns the highest scores into a random draw
without replacement, with chances in proportion to the exponential of the weights.

The gains are one array of fixed size, which each task looks up by bucket. The draw takes the k highest
scores without sorting the corpus: a few random documents serve as pivots, one pass counts the documents above
and equal to each, and only the range that holds the k-th is searched on. The chosen documents alone
are then sorted and numbered.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiforge.llm.common import Memo, ascii_lower_bytes, materialise, read_table
from lexiforge.operators.ranking import global_rank

#: What separates words: everything in ASCII but letters and digits.
SEPARATORS = bytes(c for c in range(128) if not chr(c).isalnum())
TO_WORDS = bytes.maketrans(SEPARATORS, b" " * len(SEPARATORS))
BUCKETS = 10_000
#: The longest run of words that is a feature.
LONGEST_RUN = 1
MIN_WORDS, DRAWN_PERCENT = 20, 10
SEED = 2024
#: Pivots that one pass compares the remaining documents with.
PIVOTS = 15


_bucket_of = Memo(lambda feature: zlib.crc32(feature) % BUCKETS)


def feature_buckets(text: str | None, longest_run: int = LONGEST_RUN) -> tuple[int, np.ndarray]:
    """The number of words of a text and the bucket of each of its features, repeats included.

    Words are in lower case as far as ASCII goes; a null text has none. Features are all runs of up to
    ``longest_run`` words, joined by a space."""
    words = ascii_lower_bytes(text or "").translate(TO_WORDS).split()
    found = list(words)
    for n in range(2, longest_run + 1):
        found += map(b" ".join, zip(*(words[i:] for i in range(n))))
    return len(words), np.fromiter(map(_bucket_of.__getitem__, found), np.int64, len(found))


def bucket_counts(texts: DataFrame, longest_run: int = LONGEST_RUN) -> DataFrame:
    """(bucket, n) of all features of ``texts`` (text), as one row per task and bucket."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                total += np.bincount(feature_buckets(text, longest_run)[1], minlength=BUCKETS)
        yield pd.DataFrame({"bucket": np.arange(BUCKETS), "n": total})

    return texts.select("text").mapInPandas(count, "bucket long, n long")


def bucket_gains(corpus: DataFrame, target: DataFrame, longest_run: int = LONGEST_RUN) -> np.ndarray:
    """Per bucket, a thousand times the logarithm of how much likelier it is in the target."""
    both = (bucket_counts(corpus, longest_run).select("bucket", F.col("n").alias("s"), F.lit(0).alias("t"))
            .union(bucket_counts(target, longest_run).select("bucket", F.lit(0), "n")))
    counts = both.groupBy("bucket").agg(F.sum("s").alias("s"), F.sum("t").alias("t")).toPandas()
    s, t = (np.zeros(BUCKETS) for _ in range(2))
    s[counts["bucket"]], t[counts["bucket"]] = counts["s"], counts["t"]
    return np.floor(1000 * np.log((t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS)))).astype(np.int64)


def document_weights(documents: DataFrame, gains: np.ndarray, longest_run: int = LONGEST_RUN) -> DataFrame:
    """(doc_id, n_words, n_features, weight) per document; a text without features weighs 0."""
    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            n_words, buckets = feature_buckets(text, longest_run)
            rows.append((n_words, len(buckets), int(gains[buckets].sum()) // max(len(buckets), 1)))
        return pd.DataFrame(rows, columns=["n_words", "n_features", "weight"])

    return documents.select("doc_id", weigh("text").alias("w")).select("doc_id", "w.*")


def gumbel(doc_id: Column, seed: int = SEED) -> Column:
    """Noise in thousandths that depends on the id and the seed alone."""
    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0))).cast("long")


def kth_key(rows: DataFrame, k: int) -> tuple[int, int]:
    """The k-th (score, doc_id) of ``rows``, highest scores first, then smallest ids; 1 <= k <= number of rows.

    Every pass draws pivots from the rows left and counts the rows before and at each, so the range
    shrinks to about a pivot's share. Equal rows are counted together, so any number of ties ends the search.
    """
    def before(pivot) -> Column:
        return (F.col("score") > pivot[0]) | ((F.col("score") == pivot[0]) & (F.col("doc_id") < pivot[1]))

    def at(pivot) -> Column:
        return (F.col("score") == pivot[0]) & (F.col("doc_id") == pivot[1])

    turn = 0
    while True:
        turn += 1
        drawn = rows.orderBy(F.xxhash64("doc_id", "score", F.lit(turn))).select("score", "doc_id").limit(PIVOTS).collect()
        pivots = sorted({(r.score, r.doc_id) for r in drawn}, key=lambda p: (-p[0], p[1]))
        counts = rows.agg(*[F.count_if(c) for p in pivots for c in (before(p), at(p))]).first()
        after, until, skipped = None, None, 0
        for i, pivot in enumerate(pivots):
            earlier, equal = counts[2 * i], counts[2 * i + 1]
            if earlier < k <= earlier + equal:
                return pivot
            if k > earlier + equal:
                after, skipped = pivot, earlier + equal
            else:
                until = pivot
                break
        if after is not None:
            rows = rows.filter(~before(after) & ~at(after))
        if until is not None:
            rows = rows.filter(before(until))
        k -= skipped


def resample(documents: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, min_words: int = MIN_WORDS,
             longest_run: int = LONGEST_RUN, seed: int = SEED) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) of every document; rank is null for those not drawn.

    ``documents`` has doc_id and text, ``target`` has text. Drawn are ``percent`` of the documents with at
    least ``min_words`` words. Documents without an id get no score and are never drawn; repeated
    rows each count, and stand next to each other in the ranking.
    """
    weighted = document_weights(documents, bucket_gains(documents, target, longest_run), longest_run)
    scored = materialise(weighted.withColumn("score", F.col("weight") + gumbel(F.col("doc_id"), seed)), "resampling-scores")
    long_enough = (F.col("n_words") >= min_words) & F.col("doc_id").isNotNull()
    k = scored.filter(long_enough).count() * percent // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    if not k:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    score, doc_id = kth_key(scored.filter(long_enough), k)
    wins = long_enough & ((F.col("score") > score) | ((F.col("score") == score) & (F.col("doc_id") <= doc_id)))
    ranked = global_rank(scored.filter(wins).select(*columns), [F.desc("score"), F.col("doc_id")])
    rank = F.col("rank").cast("long")
    return (ranked.select(*columns, F.when(rank <= k, rank).alias("rank"))
            .union(scored.filter(~F.coalesce(wins, F.lit(False))).select(*columns, F.lit(None).cast("long"))))


def resample_towards_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of ``documents``, drawn to resemble the texts of ``benchmark``; every document with its score."""
    return resample(read_table(spark, tables_dir, "documents").select("doc_id", "text"),
                    read_table(spark, tables_dir, "benchmark").select("text"))
