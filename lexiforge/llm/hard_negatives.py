"""Hard negatives for contrastive training, by walking shared candidate lists.

Embeddings become integer vectors, so that scores are exact and ties are real ones. A row's score is its
inner product with an anchor; the best rows of the anchor's own label are its positives, and a hard
negative is a row of another label that scores nearly as high as a positive, but not so high that it is
likely to be a positive without its label.

Anchors are grouped by direction. No row can score more with a member of a group than its own length times
the member's, times the cosine of its angle to the group's centre less the group's spread. Rows sorted by
that bound once serve the whole group: each member walks down the list until the bound of the next row is
below all that it still looks for, which proves that nothing is missed. Tasks walk their own share of the
rows, and their best rows are merged. Anchors pass in blocks of a bounded size, so that a block fits
into a broadcast however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiforge.llm.common import materialise, read_table
from lexiforge.operators.ranking import top_k_per_group
from lexiforge.session import run_folder

#: One unit of an embedding's component in the integer vectors.
SCALE = 256
POSITIVES, NEGATIVES = 5, 3
#: A negative's score lies between these percentages of the positive's.
LOWEST_PERCENT, HIGHEST_PERCENT = 50, 95
#: Anchors that one pass over the rows serves, and how many of them share a list on average.
BLOCK, MEMBERS = 16_384, 64
#: Rows that a walk scores at once.
STEP = 1024

FOUND = "anchor_id long, positive_id long, positive_score long, found_id long, score long"
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def integer_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, label, vector) of the rows that take part: those with an id, a label and finite components only.

    Rows that share an id count as one, the smallest by label and vector. Short vectors count as if
    filled up with zeros. Components beyond 2**20 lose the exactness of the scores.
    """
    good = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & good)
            .select(F.col("vec_id").cast("long"), F.struct(
                F.col("label").cast("long").alias("label"),
                F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("vector")).alias("row"))
            .groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"))
    rows = materialise(rows, "integer-vectors")
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    return rows.withColumn("vector", F.slice(F.concat("vector", F.array_repeat(F.lit(0).cast("long"), width)), 1, width))


def matrix(column: pa.ChunkedArray | pa.Array, n: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(n, -1)


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)


def group_anchors(vectors: np.ndarray, rounds: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The group of each anchor and the centres, by k-means on directions."""
    directions = unit(vectors)
    centres = directions[np.linspace(0, len(directions) - 1, -(-len(directions) // MEMBERS)).astype(int)]
    for _ in range(rounds):
        group = np.argmax(directions @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, group, directions)
        centres = np.where(np.linalg.norm(sums, axis=1, keepdims=True) > 0, unit(sums), centres)
    return np.argmax(directions @ centres.T, axis=1), centres


def angles(vectors: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(unit(vectors) @ centre, -1, 1))


def best_of(slot: np.ndarray, score: np.ndarray, row_id: np.ndarray, n: int) -> tuple[np.ndarray, ...]:
    """The first ``n`` rows of each slot: highest scores, ties to smaller ids."""
    order = np.lexsort((row_id, -score, slot))
    slot, score, row_id = slot[order], score[order], row_id[order]
    first = np.searchsorted(slot, slot, side="left")
    keep = np.arange(len(slot)) - first < n
    return slot[keep], score[keep], row_id[keep]


class Search:
    """What each anchor looks for: ``n`` rows per slot with scores from ``low`` to ``high``."""

    def __init__(self, ids, labels, vectors, groups, centres, anchor, low, high, same_label: bool, n: int):
        self.ids, self.labels, self.vectors, self.groups, self.centres = ids, labels, vectors, groups, centres
        self.anchor, self.low, self.high, self.same_label, self.n = anchor, low, high, same_label, n

    def run(self, batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, ...]:
        """(slot, score, id) of the best rows of all batches."""
        found = (np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64))
        floor = self.low.astype(np.float64)
        lengths = np.linalg.norm(self.vectors, axis=1)
        slots_of = [np.flatnonzero(self.groups[self.anchor] == g) for g in range(len(self.centres))]
        spreads = [angles(self.vectors[self.groups == g], c).max(initial=0) for g, c in enumerate(self.centres)]
        for batch in batches:
            if not batch.num_rows:
                continue
            rows, ids, labels = matrix(batch["vector"], batch.num_rows), batch["vec_id"].to_numpy(), batch["label"].to_numpy()
            row_lengths = np.linalg.norm(rows, axis=1)
            for slots, spread, centre in zip(slots_of, spreads, self.centres):
                bound = row_lengths * np.cos(np.maximum(angles(rows, centre) - spread, 0))
                order = np.argsort(-bound)
                for start in range(0, len(order), STEP):
                    # The margin covers the rounding of the bound.
                    limit = bound[order[start]] * lengths[self.anchor[slots]]
                    slots = slots[limit + 1e-6 * np.abs(limit) + 1 >= floor[slots]]
                    if not len(slots):
                        break
                    at, anchors = order[start:start + STEP], self.anchor[slots]
                    members, place = np.unique(anchors, return_inverse=True)
                    score = (self.vectors[members] @ rows[at].T)
                    fits = (self.labels[members, None] == labels[at]) == self.same_label
                    score = np.where(fits & (self.ids[members, None] != ids[at]), score, np.nan)[place]
                    slot, row = np.nonzero((score >= floor[slots, None]) & (score <= self.high[slots, None]))
                    if len(slot):
                        new = (slots[slot], score[slot, row], ids[at[row]])
                        found = best_of(*map(np.concatenate, zip(found, new)), self.n)
                        first = np.flatnonzero(np.r_[True, np.diff(found[0]) > 0])
                        full = np.diff(np.r_[first, len(found[0])]) == self.n
                        floor[found[0][first[full]]] = found[1][first[full] + self.n - 1]
        return found


def search(rows: DataFrame, wanted: Search, anchor_ids: np.ndarray, positive_ids: np.ndarray, positive_scores: np.ndarray) -> DataFrame:
    """Every task's best rows for each slot; slot ``i`` belongs to the ``i``-th anchor and positive."""
    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slot, score, row_id = wanted.run(batches)
        yield pa.RecordBatch.from_arrays(
            [pa.array(x, pa.int64()) for x in (anchor_ids[slot], positive_ids[slot], positive_scores[slot], row_id, score.astype(np.int64))],
            ["anchor_id", "positive_id", "positive_score", "found_id", "score"])

    return rows.mapInArrow(walk, FOUND)


def hard_negatives(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """Up to three hard negatives for each positive of each anchor.

    ``vectors`` has vec_id, embedding and label; ``is_anchor`` is a condition on vec_id and label. Anchors
    without a positive, and positives without a negative, give no row. Empty tables give none either.
    """
    spark = vectors.sparkSession
    rows = integer_vectors(vectors)
    out = run_folder(spark, "hard-negatives")
    anchors = rows.filter(is_anchor)
    blocks = max(1, -(-anchors.count() * 5 // (4 * BLOCK)))  # hashing fills blocks unevenly
    for block in range(blocks):
        part = anchors.filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).orderBy("vec_id").toArrow()
        if not part.num_rows:
            continue
        ids, labels = part["vec_id"].to_numpy(), part["label"].to_numpy()
        points = matrix(part["vector"], len(ids))
        shared = (ids, labels, points, *group_anchors(points))
        anywhere = np.full(len(ids), np.inf)
        own = np.zeros(len(ids), np.int64)
        similar = search(rows, Search(*shared, np.arange(len(ids)), -anywhere, anywhere, True, POSITIVES), ids, own, own)
        order = [F.desc("score"), F.col("found_id")]
        positives = top_k_per_group(similar, ["anchor_id"], order, POSITIVES).orderBy("anchor_id", "rank").toArrow()
        anchor_id, positive_id, score = (positives[c].to_numpy() for c in ("anchor_id", "found_id", "score"))
        low, high = -(-LOWEST_PERCENT * score // 100), HIGHEST_PERCENT * score // 100
        wanted = Search(*shared, np.searchsorted(ids, anchor_id), low, high, False, NEGATIVES)
        best = top_k_per_group(search(rows, wanted, anchor_id, positive_id, score), ["anchor_id", "positive_id"], order, NEGATIVES)
        best.select("anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")).write.parquet(f"{out}/block={block}")
    if not anchors.head(1):
        return spark.createDataFrame([], RESULT)
    return spark.read.schema(RESULT).parquet(f"{out}/block=*")


def mine_hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth vector of ``embeddings``, searched among all.

    Every seventh vector moves to the next of ten labels first, so that the search also meets
    rows whose label disagrees with their neighbourhood.
    """
    vectors = read_table(spark, tables_dir, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(vectors.select("vec_id", "embedding", moved.alias("label")), F.col("vec_id") % 50 == 0)
