"""Groups of near-duplicate documents, from HyperMinHash sketches and exact comparisons.

A document is the set of its five-word shingles; two are linked if their sets share at least a given
percentage of what they have together. Documents with equal sets are one class, and only classes are compared.

Sketch: hashes fall into buckets, and a bucket keeps its smallest hash in 16 bits, as the number of
leading zeros and ten bits of mantissa. Two documents agree in a bucket with a probability of their
similarity, plus a little for collisions, which the estimate takes off again.

Search: registers are banded, and documents that agree on a whole band become candidates. To list all
pairs of a large group would be hopeless, so each band compares its documents with one leader only,
the one that agrees with others most often, which in a group of copies is close to the original.
Most groups are connected by that. What may still be linked across components is found exactly, by the
edits that turn the leader's set into a document's: two copies that are linked to each other but not both
to their leader must share many edits, so they meet at one of the rarest.
Candidates that the sketches put far below the limit are dropped, and the rest compared on their full sets.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, LongType, StructField, StructType

from lexiforge.llm.common import Memo, ascii_lower_bytes, materialise, read_table
from lexiforge.llm.components import connected_components

SHINGLE = 5
#: The limit for a report of near-duplicates, and the wider one for cleaning a corpus.
PERCENT, CLEANING_PERCENT = 85, 80
REGISTERS = 256
MANTISSA_BITS = 10
EMPTY = 0xFFFF
#: How many bands there are, and the chance with which a pair at the limit agrees on one of them.
#: All bands share the registers and so tend to fail together. Simulated with that, the search misses
#: a pair at a limit of 80% or 85% with a probability under 1e-6.
BANDS, BAND_CHANCE = 32, 0.37
#: Estimates so many deviations below the limit rule a pair out.
DEVIATIONS = 5
#: A bitmap of 4 KB stands for about so many ids, and there are at most so many bitmaps.
BITMAP_IDS, BITMAPS = 2048, 4096

SKETCH = StructType([*[StructField(name, LongType()) for name in ("n_shingles", "set_a", "set_b")], StructField("registers", BinaryType())])

_word_hashes = Memo(xxhash.xxh64_intdigest, 50_000)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def shingle_set(text: str | None) -> np.ndarray:
    """The sorted hashes of the distinct shingles of a text. A text of one to four words has one."""
    words = ascii_lower_bytes(text or "").split()
    hashes = np.fromiter(map(_word_hashes.__getitem__, words), np.uint64, len(words))
    size = min(SHINGLE, len(words))
    if not size:
        return hashes
    total = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + len(total)]
    return np.unique(mix(total))


def registers(shingles: np.ndarray) -> np.ndarray:
    """The HyperMinHash registers of a shingle set that isn't empty.

    The first bits of a hash choose the bucket, so in sorted order the first hash of a bucket is
    its smallest. Buckets without a hash borrow from others, in an order that is the same for
    all documents; else short texts would hardly have anything to compare.
    """
    bits = REGISTERS.bit_length() - 1
    starts = np.searchsorted(shingles, np.arange(REGISTERS, dtype=np.uint64) << np.uint64(64 - bits))
    found = shingles[np.minimum(starts, len(shingles) - 1)]
    filled = (found >> np.uint64(64 - bits)) == np.arange(REGISTERS, dtype=np.uint64)
    rest = found & np.uint64((1 << (64 - bits)) - 1)
    # A float holds exactly what is kept: its exponent counts the leading zeros.
    float_bits = (rest.astype(np.float64) + 1).view(np.int64)
    packed = ((float_bits >> (52 - MANTISSA_BITS)) - (1023 << MANTISSA_BITS)).astype(np.uint16)
    out = np.where(filled, packed, EMPTY).astype(np.uint16)
    own = out.copy()
    for order in BORROWING:
        if (missing := out == EMPTY).any():
            out = np.where(missing, own[order], out)
        else:
            return out
    left = np.flatnonzero(own != EMPTY)
    return np.where(out == EMPTY, own[left[np.searchsorted(left, np.arange(REGISTERS)) % len(left)]], out)


BORROWING = [np.random.default_rng(i).permutation(REGISTERS) for i in range(200)]


def band_places(percent: int) -> np.ndarray:
    """The registers of each band."""
    rows = int(np.log(BAND_CHANCE) / np.log(percent / 100))
    return np.stack([np.random.default_rng(5000 + i).permutation(REGISTERS)[:rows] for i in range(BANDS)])


def lowest_estimate(percent: int) -> float:
    """Pairs with a lower estimate are not compared."""
    limit = percent / 100
    return limit - DEVIATIONS * (limit * (1 - limit) / REGISTERS) ** 0.5


def estimate(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Similarities from rows of registers, less the expected share of chance agreements."""
    ratio = np.maximum(size_a, size_b) / np.minimum(size_a, size_b)
    by_chance = 0.16992 * 2.0 ** -MANTISSA_BITS * 4 * ratio / (1 + ratio) ** 2
    return ((a == b).mean(axis=1) - by_chance) / (1 - by_chance)


def unpack(sketches: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(sketches), np.uint16).reshape(-1, REGISTERS)


@F.pandas_udf(SKETCH)
def sketch(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        found = shingle_set(text)
        if len(found):
            sums = [int(mix(found + np.uint64(salt)).sum().view(np.int64)) for salt in (1, 2)]
            rows.append((len(found), *sums, registers(found).tobytes()))
        else:
            rows.append((0, 0, 0, None))
    return pd.DataFrame(rows, columns=["n_shingles", "set_a", "set_b", "registers"])


def band_keys(column: Column, places: np.ndarray) -> Column:
    """One hash per band of registers."""
    factors = mix(np.arange(1, places.shape[1] + 1, dtype=np.uint64)) | np.uint64(1)
    salts = mix(np.arange(len(places), dtype=np.uint64) + np.uint64(places.shape[1] << 20))

    @F.pandas_udf("array<long>")
    def keys(sketches: pd.Series) -> pd.Series:
        found = unpack(sketches).astype(np.uint64)
        out = np.empty((len(found), len(places)), np.uint64)
        for i, place in enumerate(places):
            out[:, i] = mix((found[:, place] * factors).sum(axis=1, dtype=np.uint64) + salts[i])
        return pd.Series(list(out.view(np.int64)), dtype=object)

    return keys(column)


@F.pandas_udf(BooleanType())
def may_be_linked(a: pd.Series, b: pd.Series, size_a: pd.Series, size_b: pd.Series, lowest: pd.Series) -> pd.Series:
    return pd.Series(estimate(unpack(a), unpack(b), size_a.to_numpy(), size_b.to_numpy()) >= lowest.to_numpy())


@F.pandas_udf(BinaryType())
def packed_set(texts: pd.Series) -> pd.Series:
    return pd.Series([shingle_set(t).tobytes() for t in texts], dtype=object)


@F.pandas_udf(ArrayType(LongType()))
def edits(sets: pd.Series, leader_sets: pd.Series, leaders: pd.Series) -> pd.Series:
    """The shingles that only one of two sets has, under names of their own for each leader."""
    out = []
    for x, y, leader in zip(sets, leader_sets, leaders):
        found = np.setxor1d(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), assume_unique=True)
        out.append(mix(found ^ mix(np.array([leader]).astype(np.uint64))).view(np.int64))
    return pd.Series(out, dtype=object)


@F.pandas_udf(BooleanType())
def are_linked(a: pd.Series, b: pd.Series, percent: pd.Series) -> pd.Series:
    out = []
    for x, y, least in zip(a, b, percent):
        x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
        both = len(np.intersect1d(x, y, assume_unique=True))
        out.append(100 * both >= least * (len(x) + len(y) - both))
    return pd.Series(out, dtype=bool)


def likely_rows(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id is in ``ids``, and a few others.

    A join would shuffle all texts to find those of a few ids. Bitmaps of hashed ids, 16 MB at most, go to
    every task instead and leave little to join."""
    bitmaps = min(BITMAPS, ids.count() // BITMAP_IDS + 1)
    place = F.pmod(F.xxhash64("id"), F.lit(bitmaps << 15))
    bitmap, bit = F.shiftright(place, 15).alias("bitmap"), place.bitwiseAND(F.lit((1 << 15) - 1)).alias("bit")
    marks = ids.select(bitmap, bit).repartition("bitmap").groupBy("bitmap").agg(F.bitmap_construct_agg("bit").alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", F.shiftright("bit", 3).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    return (docs.select("*", bitmap, bit).join(F.broadcast(marks), "bitmap")
            .filter(F.getbit(byte, (F.col("bit") % 8).cast("int")) == 1).select(*docs.columns))


def shingle_sets(docs: DataFrame, ids: DataFrame, name: str) -> DataFrame:
    """``(id, set)`` for the rows of ``docs`` whose id is in ``ids``, which holds each id once."""
    return materialise(likely_rows(docs, ids).join(ids, "id").select("id", packed_set("text").alias("set")), name)


def confirmed(pairs: DataFrame, classes: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of ``pairs`` that are linked: by estimate first, then on full sets."""
    of = lambda side: classes.select(F.col("id").alias(side), F.col("registers").alias(f"registers_{side}"), F.col("n_shingles").alias(f"n_{side}"))
    likely = (pairs.join(of("a"), "a").join(of("b"), "b")
              .filter((100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
                      & may_be_linked("registers_a", "registers_b", "n_a", "n_b", F.lit(lowest_estimate(percent)))))
    likely = materialise(likely.select("a", "b"), "duplicate-candidates")
    wanted = materialise(likely.select("a").union(likely.select("b")).distinct().withColumnRenamed("a", "id"), "duplicate-wanted")
    sets = shingle_sets(docs, wanted, "duplicate-sets")
    side = lambda name: sets.select(F.col("id").alias(name), F.col("set").alias(f"set_{name}"))
    return materialise(likely.join(side("a"), "a").join(side("b"), "b").filter(are_linked("set_a", "set_b", F.lit(percent))).select("a", "b").distinct(), "duplicate-links")


def leader_pairs(classes: DataFrame, percent: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The members ``(key, id)`` of each band with several documents, its leader ``(key, b)``, and the pairs of both."""
    banded = classes.select("id", F.explode(band_keys(F.col("registers"), band_places(percent))).alias("key"))
    banded = materialise(banded, "duplicate-bands")
    shared = banded.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    members = materialise(banded.join(shared, "key"), "duplicate-members")
    fame = members.groupBy("id").agg(F.sum(F.log("n")).alias("fame"))
    leaders = members.join(fame, "id").groupBy("key").agg(F.max(F.struct(F.round("fame", 6), "id")).alias("top")).select("key", F.col("top.id").alias("b"))
    leaders = materialise(leaders, "duplicate-leaders")
    return members.select("key", "id"), leaders, members.join(leaders, "key").filter("id != b").select(F.col("id").alias("a"), "b").distinct()


def open_documents(members: DataFrame, leaders: DataFrame, groups: DataFrame) -> DataFrame:
    """``(leader, id, component)`` for all documents of bands that still hold several components."""
    placed = (members.join(leaders, "key").join(groups, F.col("id") == F.col("node"), "left")
              .select("key", F.col("b").alias("leader"), "id", F.coalesce("component", "id").alias("component")))
    open_keys = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low != high")
    return placed.join(open_keys.select("key"), "key").select("leader", "id", "component").distinct()


def remaining_pairs(near: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """All pairs of ``near`` (leader, id, component) that may be linked, have one leader and are of two components.

    Let X be the edits of a document, the shingles in which it differs from its leader L, and t = (100 - percent) /
    (100 + percent). Two sets are linked if they differ in at most t of their summed sizes, and two documents
    differ in the edits that only one of them has. So if y is not linked to L, it can be linked to x only if
    they share more than (|X| + t (|L| - |x|)) / 2 edits; whatever y is, they share at least (|X| - t (|x| + |L|)) / 2.
    Of the edits found in several components, rarest first, one of the first few must then be common to both.
    """
    ids = materialise(near.select("id").union(near.select("leader")).distinct(), "duplicate-open-ids")
    sets = shingle_sets(docs, ids, "duplicate-open-sets")
    leader_sets = sets.select(F.col("id").alias("leader"), F.col("set").alias("leader_set"))
    size = lambda c: F.octet_length(c) / 8
    edited = near.join(sets, "id").join(leader_sets, "leader").select(
        F.monotonically_increasing_id().alias("row"), "id", "component", size("set").cast("long").alias("n"),
        size("leader_set").cast("long").alias("n_leader"), edits("set", "leader_set", "leader").alias("edits"))
    edited = materialise(edited.withColumn("x", F.size("edits").cast("long")).filter("x > 0"), "duplicate-edits")
    each = edited.select("row", "component", F.explode("edits").alias("edit"))
    common = each.groupBy("edit").agg(F.count("*").alias("times"), F.min("component").alias("low"), F.max("component").alias("high")).filter("low != high")
    shared = each.join(common.select("edit", "times"), "edit").groupBy("row").agg(F.array_sort(F.collect_list(F.struct("times", "edit"))).alias("shared"))

    far, near_by = 100 + percent, 100 - percent
    first = (edited.drop("edits").join(shared, "row").withColumn("m", F.size("shared"))
             .withColumn("linked", F.expr(f"x * {far} <= (n + n_leader) * {near_by}"))
             .withColumn("short", F.expr(f"m - floor((x * {far} + (n_leader - n) * {near_by}) / {2 * far})"))
             .withColumn("long", F.expr(f"m + 1 - greatest(1, ceil((x * {far} - (n + n_leader) * {near_by}) / {2 * far}))"))
             .withColumn("take", F.greatest(F.lit(0), F.when(F.col("linked"), F.col("short")).otherwise(F.col("long"))).cast("int")))
    first = first.select("id", "component", "n", "x", "m", "linked", "short", F.posexplode(F.slice("shared", F.lit(1), F.col("take"))).alias("place", "s"))
    first = materialise(first.select("id", "component", "n", "x", "linked", (F.col("place") < F.col("short")).alias("early"),
                                     (F.col("m") - F.col("place")).alias("rest"), F.col("s.edit").alias("edit")), "duplicate-first-edits")
    side = lambda rows, name: rows.select("edit", *[F.col(c).alias(f"{c}_{name}") for c in ("id", "component", "n", "x", "rest")])
    # What follows the first common edit bounds how many there are.
    enough = F.expr(f"2 * {far} * least(rest_a, rest_b) >= (x_a + x_b) * {far} - (n_a + n_b) * {near_by}")
    strangers, friends = first.filter("not linked"), first.filter("linked")
    found = (side(strangers.filter("early"), "a").join(side(strangers.filter("early"), "b"), "edit").filter(F.expr("component_a < component_b") & enough)
             .union(side(friends, "a").join(side(strangers, "b"), "edit").filter(F.expr("component_a != component_b") & enough)))
    return found.select(F.col("id_a").alias("a"), F.col("id_b").alias("b")).distinct()


def duplicate_groups(docs: DataFrame, percent: int) -> DataFrame:
    """``(id, n_shingles, component)`` for each row of ``docs`` (id long, text). Documents are linked from
    a similarity of ``percent`` on.

    ``component`` is the smallest id that links lead to, the row's own included. Null and wordless
    texts have no shingles and no links. Rows with one id count as one document.
    """
    sketches = materialise(docs.select("id", sketch("text").alias("s")).select("id", "s.*"), "duplicate-sketches")
    same = ["set_a", "set_b", "n_shingles"]
    first = materialise(sketches.filter("n_shingles > 0").groupBy(*same).agg(F.min("id").alias("first")), "duplicate-classes")
    classes = materialise(sketches.join(first.select(F.col("first").alias("id"), *same), ["id", *same]).select("id", "n_shingles", "registers").dropDuplicates(["id", "n_shingles"]), "duplicate-classes")
    members, leaders, pairs = leader_pairs(classes, percent)
    links = confirmed(pairs, classes, docs, percent)
    near = materialise(open_documents(members, leaders, connected_components(links)), "duplicate-open")
    more = confirmed(remaining_pairs(near, docs, percent), classes, docs, percent)
    groups = materialise(connected_components(links.union(more)), "duplicate-groups")
    named = materialise(first.join(groups, first["first"] == groups["node"], "left").select(*same, F.coalesce("component", "first").alias("component")), "duplicate-names")
    return sketches.join(named, same, "left").select("id", "n_shingles", F.coalesce("component", "id").alias("component"))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """The document with the smallest doc_id of each group, and all that have no duplicates, with
    the columns they came with. Rows without a doc_id are kept."""
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs["doc_id"].alias("id"))
    found = duplicate_groups(docs.select(docs["doc_id"].alias("id"), docs["text"].alias("text")), CLEANING_PERCENT)
    dropped = materialise(found.filter("component != id").select("id").distinct(), "duplicate-dropped")
    return rows.join(dropped, "id", "left_anti").select("row.*")


def find_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of every document, and whether it is the one to keep."""
    docs = read_table(spark, tables_dir, "documents")
    return duplicate_groups(docs.select(F.col("doc_id").alias("id"), "text"), PERCENT).select(
        F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept"))
