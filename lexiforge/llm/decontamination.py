"""Find benchmark items inside documents, also when they were slightly changed.

An item leaks if some passage of a document, as long as the item, has a similarity of 0.8 or more
with it on five-word shingles. Looking at every passage of every length would be hopeless, but a
similar passage shares shingles with its item, and a shared shingle says where the passage must
begin. So only passages that begin there are fingerprinted.

A SimHash over its words gives each passage and each item 64 bits. Two fingerprints that differ in
at most ``RADIUS`` bits agree fully in one of ``RADIUS + 1`` blocks of bits, so a join on equal
blocks finds every pair within the radius. The exact similarity, in which repeated shingles weigh
as often as they occur, decides about each of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiforge.llm.common import ascii_lower, materialise, read_table, words

SHINGLE = 5
SIMILARITY = 0.8
#: Passages with a similarity of 0.8 differ from their item in about one word in thirty, and so in
#: 5 of 64 bits; 19 is over six deviations above that.
RADIUS = 19
BITS = 64


def shingle_at(place: Column) -> Column:
    """The hash of the five words from ``place`` (from 0) of the column ``words``."""
    return F.xxhash64(*[F.get("words", place + i) for i in range(SHINGLE)])


def shingled(rows: DataFrame, *keys: str) -> DataFrame:
    """``(*keys, place, shingle)`` for each five-word shingle of the column ``words``."""
    return (rows.filter(F.size("words") >= SHINGLE)
            .select(*keys, "words", F.posexplode("words").alias("place", "word")).filter(F.col("place") <= F.size("words") - SHINGLE)
            .select(*keys, "place", shingle_at(F.col("place")).alias("shingle")))


def simhash(text_words: Column) -> Column:
    """64 bits: bit b is set if it is set in the hashes of more than half of the words."""
    hashes = F.transform(text_words, lambda w: F.xxhash64(w))
    half = F.size(text_words) / 2

    def votes(b: Column) -> Column:
        return F.aggregate(hashes, F.lit(0), lambda n, h: n + F.getbit(h, b).cast("int"))

    bits = F.transform(F.sequence(F.lit(0), F.lit(BITS - 1)), lambda b: F.when(votes(b) > half, F.lit("1")).otherwise(F.lit("0")))
    # Read as two halves, because a number of 64 binary digits exceeds a signed long.
    number = lambda start: F.conv(F.array_join(F.slice(bits, start, BITS // 2), ""), 2, 10).cast("long")
    return F.shiftleft(number(1), BITS // 2).bitwiseOR(number(BITS // 2 + 1))


def blocks(fingerprint: Column) -> Column:
    """``RADIUS + 1`` blocks of bits, each with its number, which together cover the fingerprint."""
    edges = [round(i * BITS / (RADIUS + 1)) for i in range(RADIUS + 2)]
    return F.array(*[F.shiftrightunsigned(fingerprint, a).bitwiseAND(F.lit((1 << (b - a)) - 1)) * (RADIUS + 1) + i
                     for i, (a, b) in enumerate(zip(edges, edges[1:]))])


def counted_shingles(text_words: Column) -> Column:
    """Shingles numbered by occurrence, so that sets of them compare as multisets."""
    all_of = F.transform(F.sequence(F.lit(0), F.size(text_words) - SHINGLE),
                         lambda i: F.array_join(F.slice(text_words, i + 1, SHINGLE), " "))
    return F.transform(all_of, lambda s, i: F.concat(s, F.lit(" "), F.size(F.filter(F.slice(all_of, 1, i + 1), lambda x: x == s)).cast("string")))


def similarity(a: Column, b: Column) -> Column:
    """Weighted Jaccard similarity of two arrays from ``counted_shingles``."""
    both = F.size(F.array_intersect(a, b))
    return both / (F.size(a) + F.size(b) - both)


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``(key, item_id, place, similarity)``: each item found in a document, once, where it matches
    best (the first place on a tie; ``place`` counts words from 0).

    ``docs`` has ``key`` and ``text``, ``items`` has ``item_id`` and ``text``. Texts are compared in
    lower case (A-Z) by word. Null texts and texts under five words match nothing, nor do items
    under five words, which are no more than phrases. Items with equal ids or texts are each found.
    """
    tests = materialise(items.select(F.struct("item_id", F.xxhash64("text").alias("text_hash")).alias("item"),
                                     words(ascii_lower(F.col("text"))).alias("words")).distinct().filter(F.size("words") >= SHINGLE), "leak-items")
    seeds = materialise(shingled(tests.withColumn("length", F.size("words")), "item", "length")
                        .select("shingle", "item", "length", F.col("place").alias("item_place")), "leak-seeds")
    texts = docs.select("key", words(ascii_lower(F.col("text"))).alias("words"))
    # Each shared shingle names a passage. Its words are cut out here, so documents are read once.
    hits = (texts.filter(F.size("words") >= SHINGLE)
            .select("key", "words", F.posexplode("words").alias("place", "word")).filter(F.col("place") <= F.size("words") - SHINGLE)
            .withColumn("shingle", shingle_at(F.col("place"))).join(seeds, "shingle"))
    start = F.greatest(F.col("place") - F.col("item_place"), F.lit(0))
    passages = materialise(hits.select("key", "item", start.alias("place"), F.slice("words", start + 1, F.col("length")).alias("passage"))
                           .dropDuplicates(["key", "item", "place"]), "leak-passages")
    marked = passages.filter(F.size("passage") >= SHINGLE).withColumn("print", simhash(F.col("passage"))).withColumn("block", F.explode(blocks(F.col("print"))))
    known = tests.withColumn("item_print", simhash(F.col("words"))).withColumn("block", F.explode(blocks(F.col("item_print"))))
    near = (marked.join(materialise(known, "leak-blocks"), ["item", "block"])
            .filter(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
            .dropDuplicates(["key", "item", "place"]))
    checked = near.withColumn("similarity", similarity(counted_shingles(F.col("passage")), counted_shingles(F.col("words"))))
    best = F.max(F.struct("similarity", (-F.col("place")).alias("back"))).alias("best")
    return (checked.filter(F.col("similarity") >= SIMILARITY).groupBy("key", F.col("item.item_id").alias("item_id")).agg(best)
            .select("key", "item_id", (-F.col("best.back")).alias("place"), "best.similarity"))


def drop_leaking_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents in which no item is found, with the columns they came with. Rows with equal
    id and text share their fate."""
    key = lambda d: F.struct(d["doc_id"].alias("doc_id"), F.xxhash64(d["text"]).alias("text_hash"))
    leaks = materialise(find_leaks(docs.select(key(docs).alias("key"), docs["text"].alias("text")), items).select("key").distinct(), "leaking-documents")
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), key(docs).alias("key"))
    return rows.join(leaks, rows["key"].eqNullSafe(leaks["key"]), "left_anti").select("row.*")


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in the documents: document, item, place and similarity."""
    docs = read_table(spark, tables_dir, "documents")
    found = find_leaks(docs.select(F.col("doc_id").alias("key"), "text"), read_table(spark, tables_dir, "benchmark"))
    return found.withColumnRenamed("key", "doc_id")
