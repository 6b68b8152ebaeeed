"""Mix sources to target weights, as shards that can be written and read independently.

Every source gets a target number of words. Its documents are laid out in a fixed random order
and cut into blocks of equal length, and the target is a number of blocks. Which output shard
gets how many blocks of which source is decided by a splitting tree: the block quotas of all
sources are split in two halves by a multivariate hypergeometric draw, each half again, and so
on down to the shards. So each shard is a fair sample of the whole mix, the quotas add up
exactly, and no step looks at the documents. Each shard then takes its own range of the permuted
blocks and is shuffled by itself.

A source whose target exceeds its size is passed through again from the start: no block is drawn
a second time before all were drawn once. Everything follows from hashes with a seed, so that
reruns and recomputed tasks agree.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexiforge.llm.common import materialise, read_table, word_count

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_PASSES = 2
#: Blocks a source is cut into: its words come within about one document or 1/1024 of the target.
BLOCKS = 1024
SHARD_LEVELS = 4
#: Documents of one source in a bucket of the layout, about; keeps each running sum small.
BUCKET_DOCS = 4000


def uniform(*parts: Column | int) -> Column:
    """A fixed pseudo-random number in (0, 1) for the given values."""
    key = F.xxhash64(*[F.lit(p) if isinstance(p, int) else p for p in parts])
    return (F.shiftrightunsigned(key, 11) + 0.5) / float(1 << 53)


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                   most_passes: float = MOST_PASSES) -> DataFrame:
    """``(source, docs, source_size, target)``, one row per source.

    Weights repeat over the sources in code-point order, null last. A target stops at
    ``most_passes`` times the source's size and the rest is shared out again by weight, until
    none exceeds its bound. Sorted by bound over weight, those that stop come first, so two
    running sums find where the sharing ends.
    """
    totals = sizes.groupBy("source").agg(F.count("*").alias("docs"), F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    pattern = F.array(*[F.lit(float(w)) for w in weights])
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    bound = most_passes * F.col("source_size")
    ordered = Window.orderBy(bound / F.col("weight"), "rank")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    return (totals.withColumn("rank", rank)
            .withColumn("weight", F.element_at(pattern, F.pmod(F.col("rank") - 1, F.lit(len(weights))) + 1))
            .select("*", F.sum("source_size").over(everything).alias("all_words"), F.sum("weight").over(everything).alias("all_weight"),
                    F.coalesce(F.sum(bound).over(before), F.lit(0.0)).alias("stopped"),
                    F.coalesce(F.sum("weight").over(before), F.lit(0.0)).alias("stopped_weight"))
            .withColumn("level", (share * F.col("all_words") - F.col("stopped")) / (F.col("all_weight") - F.col("stopped_weight")))
            .withColumn("open_level", F.min(F.when(
                F.col("level") * F.col("weight") <= bound, F.struct(bound / F.col("weight"), "rank", "level"))).over(everything)["level"])
            .select("source", "docs", "source_size",
                    F.least(bound, F.coalesce(F.col("open_level") * F.col("weight"), bound)).cast("double").alias("target")))


def log_factorial(n: Column) -> Column:
    """ln(n!), to about double precision, from Stirling's series at n + 8."""
    z = n + 8.0
    lifted = (n + 1.0) * (n + 2.0) * (n + 3.0) * (n + 4.0) * (n + 5.0) * (n + 6.0) * (n + 7.0)
    series = 1 / (12 * z) - 1 / (360 * z * z * z) + 1 / (1260 * z * z * z * z * z)
    return (z - 0.5) * F.log(z) - z + math.log(2 * math.pi) / 2 + series - F.log(lifted)


def hypergeometric(drawn: Column, good: Column, total: Column, chance: Column) -> Column:
    """How many of ``good`` among ``total`` blocks fall into a draw of ``drawn``, by inverting the
    distribution at ``chance``. Values further than 12 deviations from the mean, with a
    probability below 1e-30, are left out."""
    ways = lambda n, k: log_factorial(n.cast("double")) - log_factorial(k.cast("double")) - log_factorial((n - k).cast("double"))
    mean = drawn * good / F.greatest(total, F.lit(1))
    reach = 12 * F.sqrt(mean * (1 - good / F.greatest(total, F.lit(1)))) + 12
    low = F.greatest(F.lit(0), drawn + good - total, F.floor(mean - reach)).cast("long")
    high = F.greatest(low, F.least(drawn, good, F.ceil(mean + reach)).cast("long"))
    chances = F.transform(F.sequence(low, high), lambda k: F.struct(
        k.alias("k"), F.exp(ways(good, k) + ways(total - good, drawn - k) - ways(total, drawn)).alias("p")))
    start = F.struct(F.lit(0.0).alias("below"), low.alias("k"))
    found = F.aggregate(chances, start, lambda seen, x: F.struct(
        (seen["below"] + x["p"]).alias("below"), F.when(seen["below"] < chance, x["k"]).otherwise(seen["k"]).alias("k")))
    return found["k"]


def split_quotas(quotas: DataFrame, levels: int, seed: int) -> DataFrame:
    """``(shard, quotas)`` from one row with an array ``quotas``: each level halves every node."""
    nodes = quotas.select(F.lit(0).cast("long").alias("shard"), "quotas")
    for level in range(levels):
        total = F.aggregate("quotas", F.lit(0).cast("long"), lambda a, x: a + x)
        state = F.struct(F.array().cast("array<bigint>").alias("taken"), total.alias("total"), F.floor(total / 2).cast("long").alias("drawn"))

        def draw(seen: Column, good: Column) -> Column:
            k = hypergeometric(seen["drawn"], good, seen["total"], uniform(F.col("shard"), F.size(seen["taken"]), level, seed))
            # One more transform, so that the drawn number is worked out once and used three times.
            return F.transform(F.array(k), lambda k: F.struct(
                F.concat(seen["taken"], F.array(k)).alias("taken"), (seen["total"] - good).alias("total"), (seen["drawn"] - k).alias("drawn")))[0]

        halves = nodes.select("shard", "quotas", F.aggregate("quotas", state, draw)["taken"].alias("left"))
        right = F.zip_with("quotas", "left", lambda a, b: a - b)
        nodes = halves.select("shard", F.posexplode(F.array(F.col("left"), right)).alias("half", "quotas")).select(
            (2 * F.col("shard") + F.col("half")).alias("shard"), "quotas")
    return nodes


def draws(targets: DataFrame, levels: int, seed: int) -> DataFrame:
    """``(source_id, block, shards)``: the shards that take each block, once per draw."""
    quota = F.round(F.col("target") * BLOCKS / F.greatest(F.col("source_size"), F.lit(1))).cast("long")
    quotas = targets.agg(F.array_sort(F.collect_list(F.struct("source_id", quota.alias("n")))).alias("all"))
    quotas = materialise(quotas.select(F.transform("all", lambda x: x["n"]).alias("quotas")), "mix-quotas")
    shares = split_quotas(quotas, levels, seed).select("shard", F.posexplode("quotas").alias("source_id", "n"))
    upto = F.sum("n").over(Window.partitionBy("source_id").orderBy("shard"))
    return (shares.withColumn("upto", upto).filter("n > 0")
            .select("source_id", "shard", F.explode(F.sequence(F.col("upto") - F.col("n"), F.col("upto") - 1)).alias("draw"))
            .groupBy("source_id", F.pmod("draw", F.lit(BLOCKS)).alias("block")).agg(F.array_sort(F.collect_list("shard")).alias("shards")))


def laid_out(sizes: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """Give each row of ``sizes`` (source, size, key, ...) its block.

    The random order is that of a hash. Its range is cut into buckets, whose sums give each
    bucket its start, so that no running sum spans a whole source.
    """
    order = F.xxhash64(F.lit(seed), "key")
    buckets = F.ceil(F.col("docs") / BUCKET_DOCS)
    position = (F.shiftrightunsigned(order, 11) / float(1 << 53) * buckets).cast("long")
    placed = (sizes.join(targets.select("source", "source_id", "docs", "source_size"), sizes["source"].eqNullSafe(targets["source"]))
              .select(sizes["*"], "source_id", "source_size", order.alias("order"), position.alias("bucket")))
    sums = placed.groupBy("source_id", "bucket").agg(F.sum("size").alias("words"))
    start = F.sum("words").over(Window.partitionBy("source_id").orderBy("bucket")) - F.col("words")
    starts = sums.select("source_id", "bucket", start.alias("start"))
    inside = Window.partitionBy("source_id", "bucket").orderBy("order", "key", "size").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("start") + F.sum("size").over(inside) - F.col("size") / 2
    block = F.least(F.floor(middle * BLOCKS / F.greatest(F.col("source_size"), F.lit(1))), F.lit(BLOCKS - 1))
    return placed.join(starts, ["source_id", "bucket"]).withColumn("block", block.cast("long"))


def with_draws(sizes: DataFrame, levels: int = SHARD_LEVELS, seed: int = 1) -> DataFrame:
    """Add ``source_size``, ``target`` and ``shards`` (one entry per time the row is taken) to rows
    of ``source``, ``size`` and ``key``, a value that identifies the row or at least its text."""
    targets = source_targets(sizes).withColumn(
        "source_id", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    targets = materialise(targets, "mix-targets")
    blocks = materialise(draws(targets, levels, seed), "mix-draws")
    placed = laid_out(sizes, targets, seed)
    return (placed.join(blocks, ["source_id", "block"], "left")
            .join(targets.select("source_id", "target"), "source_id")
            .withColumn("shards", F.coalesce("shards", F.array().cast("array<bigint>"))))


def mix_documents(docs: DataFrame, levels: int = SHARD_LEVELS, seed: int = 1) -> DataFrame:
    """The mixed corpus: every drawn document once per draw, with its ``shard`` and its ``place``.

    Needs the columns doc_id, text and source, which may hold nulls: a null source is a source,
    and a null or wordless text follows its neighbours without counting. Rows that are alike in
    doc_id and text share their draws. Extra columns are kept. Read a shard in the order of
    ``place`` for its local shuffle.
    """
    row = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs["source"].alias("source"),
                      F.xxhash64(docs["doc_id"], docs["text"]).alias("key"), word_count(docs["text"]).alias("size"))
    sizes = materialise(row.select("source", "key", "size"), "mix-sizes")
    taken = (with_draws(sizes, levels, seed).groupBy("key").agg(F.first("shards").alias("shards")).filter(F.size("shards") > 0))
    drawn = row.join(materialise(taken, "mix-taken"), "key").select("row", "key", F.posexplode("shards").alias("pass", "shard"))
    return drawn.select("row.*", F.col("shard").alias("mix_shard"), F.xxhash64(F.lit(seed), "shard", "pass", "key").alias("mix_place"))


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes of every document, beside its source's size and target."""
    docs = read_table(spark, tables_dir, "documents")
    sizes = materialise(docs.select("doc_id", "source", F.xxhash64("doc_id").alias("key"), word_count(F.col("text")).alias("size")), "mix-sizes")
    return with_draws(sizes).select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).cast("long").alias("taken"), "source", "shards")
