"""Removal of passages that an earlier document has word for word.

A word goes if it lies in a window of 13 words that also occurs in a document with a smaller id.

Equal windows must meet, but not every document can be held against every other. So each window is
filed under its anchor, the smallest hash among its runs of five words, which equal windows share.
Neighbouring windows mostly have the same anchor and travel as one short piece of text. Anchors of a
single document are dropped before any text moves. The pieces go to shards by anchor; each shard builds a
compressed full-text index of its distinct pieces, streams them through it, and reports for every
window the first document that has it. Under an anchor of very many documents, each window is filed
by itself, so that no shard depends on how often a passage was copied.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexiforge.llm.common import materialise, read_table
from lexiforge.llm.fm_index import FmIndex

WINDOW, RUN = 13, 5
#: Windows that one piece holds at most.
PIECE = WINDOW - RUN + 1
#: Anchors of more documents than this have their windows filed one by one.
COMMON = 10_000
#: Distinct pieces that a shard indexes on average.
SHARD = 40_000

_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
#: Random factors for the bytes of a word, 0 for white space, and for their places in it.
_BYTES, _PLACES = np.random.default_rng(13).integers(1, 1 << 63, (2, 256), np.uint64) * np.uint64(2) + np.uint64(1)
_BYTES[_SPACE] = 0


def pack(texts: pd.Series) -> pd.Series:
    """Texts in a third less room than a shuffle would give them."""
    compressor = zstandard.ZstdCompressor(level=3)
    return texts.map(lambda text: compressor.compress((text or "").encode("utf-8", "surrogatepass")))


def unpack(packed: bytes) -> list[bytes]:
    """The words of a packed text."""
    return zstandard.decompress(packed).split()


def rolling_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` successive words."""
    total = np.zeros(len(hashes) - size + 1, np.uint64)
    for i in range(size):
        total = (total ^ (total >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + len(total)]
    total = (total ^ (total >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return total ^ (total >> np.uint64(32))


def word_hashes(text: bytes) -> np.ndarray:
    """A hash of every word of a text. Unlike words with one hash do no harm, as windows are compared by their words."""
    letters = np.frombuffer(b" " + text, np.uint8)
    space = _SPACE[letters]
    starts = np.flatnonzero(space[:-1] > space[1:]) + 1
    if not len(starts):
        return np.zeros(0, np.uint64)
    sizes = np.append(starts[1:], len(letters)) - starts
    places = np.arange(starts[0], len(letters)) - np.repeat(starts, sizes)
    return np.add.reduceat(_BYTES[letters[starts[0]:]] * _PLACES[places & 255], starts - starts[0])


def window_anchors(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of each window, and the hashes of the words."""
    hashes = word_hashes(text)
    if len(hashes) < WINDOW:
        return np.zeros(0, np.int64), hashes
    low, covered = rolling_hashes(hashes, RUN), 1
    while covered < PIECE:
        step = min(covered, PIECE - covered)
        low = np.minimum(low[:-step], low[step:])
        covered += step
    return low.view(np.int64), hashes


def find_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(doc_id, anchor) for the distinct anchors of each text."""
    for batch in batches:
        found = [np.unique(window_anchors((text or "").encode("utf-8", "surrogatepass"))[0]) for text in batch["text"]]
        yield pd.DataFrame({"doc_id": np.repeat(batch["doc_id"].to_numpy(), [len(a) for a in found]),
                            "anchor": np.concatenate([np.zeros(0, np.int64), *found])})


def cut_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The pieces of each text whose anchors other documents have too."""
    for batch in batches:
        out = []
        for doc_id, packed, version, shared, common in zip(*(batch[c] for c in ("doc_id", "packed", "version", "shared", "common"))):
            text = zstandard.decompress(packed)
            anchors, hashes = window_anchors(text)
            if not len(anchors):
                continue
            words = text.split()
            by_itself = np.isin(anchors, common)
            kept = by_itself | np.isin(anchors, shared)
            new = np.r_[True, anchors[1:] != anchors[:-1]] | by_itself
            new |= (np.arange(len(new)) - np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))) % PIECE == 0
            starts = np.flatnonzero(new)
            ends = np.r_[starts[1:], len(new)] + WINDOW - 1
            if by_itself.any():
                anchors = np.where(by_itself, rolling_hashes(hashes, WINDOW).view(np.int64), anchors)
            out += [(doc_id, version, s, anchors[s], b" ".join(words[s:e])) for s, e in zip(starts.tolist(), ends.tolist()) if kept[s]]
        yield pd.DataFrame(out, columns=["doc_id", "version", "start", "anchor", "piece"])


def search_shard(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each distinct piece, the first document that has each of its windows.

    Pieces that no document has to give up anything of are left out."""
    filled = [batch for batch in batches if len(batch)]
    if not filled:
        return
    pieces = pd.concat(filled, ignore_index=True)
    numbers: dict[bytes, int] = {}
    texts = [[numbers.setdefault(w, len(numbers) + 1) for w in piece.split()] for piece in pieces["piece"]]
    sizes = np.array([len(t) for t in texts])
    # Number 0 ends a piece, so no match runs into the next one.
    index = FmIndex(np.concatenate([np.array([*t, 0]) for t in texts]), WINDOW)
    rows = np.full((len(texts), sizes.max()), -1)
    rows[np.arange(rows.shape[1]) >= rows.shape[1] - sizes[:, None]] = np.concatenate(texts)
    lengths, firsts = index.matches(rows)
    owners = np.repeat(pieces["first_id"].to_numpy(np.int64), sizes + 1)[index.places]
    borders = index.groups[WINDOW][:-1]
    first_of_group = np.minimum.reduceat(owners, borders)
    first_ids = first_of_group[np.searchsorted(borders, firsts, side="right") - 1]
    whole = lengths == WINDOW
    found = np.split(first_ids[whole], np.cumsum(whole.sum(axis=1))[:-1])
    out = pieces[["anchor", "piece_hash"]].assign(first_ids=found)
    yield out[[f.min() < last for f, last in zip(found, pieces["last_id"])]]


def repeated_windows(documents: DataFrame) -> DataFrame:
    """(doc_id, version, starts): where the windows start that a document with a smaller id has too.

    ``documents`` has doc_id, text, packed and version, which tells apart texts under one id."""
    # Hints keep the plan the same at every size; Spark would otherwise broadcast small tables only.
    anchors = documents.select("doc_id", "text").filter("doc_id IS NOT NULL").mapInPandas(find_anchors, "doc_id long, anchor long")
    # Counted where they lie, anchors are worked out and shuffled once.
    shared = anchors.select("*", F.count("*").over(Window.partitionBy("anchor")).alias("n")).filter("n > 1")
    common = F.col("n") > COMMON
    marks = (shared.groupBy("doc_id")
             .agg(F.collect_list(F.when(~common, F.col("anchor"))).alias("shared"), F.collect_list(F.when(common, F.col("anchor"))).alias("common")))
    pieces = (documents.join(marks.hint("shuffle_hash"), "doc_id").select("doc_id", "packed", "version", "shared", "common")
              .mapInPandas(cut_pieces, "doc_id long, version long, start int, anchor long, piece binary"))
    pieces = materialise(pieces, "shared-pieces", "zstd").withColumn("piece_hash", F.xxhash64("piece"))
    distinct = materialise(pieces.groupBy("anchor", "piece", "piece_hash").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")), "distinct-pieces", "zstd")
    shards = distinct.count() // SHARD + 1
    found = distinct.repartition(shards, "anchor").mapInPandas(search_shard, "anchor long, piece_hash long, first_ids array<long>")
    earlier = F.filter(F.sequence(F.lit(0), F.size("first_ids") - 1), lambda i: F.get("first_ids", i) < F.col("doc_id"))
    return (pieces.drop("piece").join(found.hint("shuffle_hash"), ["anchor", "piece_hash"])
            .select("doc_id", "version", F.transform(earlier, lambda i: i + F.col("start")).alias("starts")).filter(F.size("starts") > 0)
            .groupBy("doc_id", "version").agg(F.flatten(F.collect_list("starts")).alias("starts")))


def cut_out(texts: pd.Series, starts: pd.Series) -> pd.DataFrame:
    """What is left of packed texts without the words of the given windows."""
    rows = []
    for text, windows in zip(texts, starts):
        words = unpack(text)
        n = len(words)
        if windows is not None:
            change = np.zeros(n + 1, np.int64)
            np.add.at(change, windows, 1)
            np.add.at(change, windows + WINDOW, -1)
            words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
        rows.append((n, n - len(words), b" ".join(words).decode("utf-8", "surrogatepass")))
    return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])


def without_repeats(documents: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_removed, kept) of every row of ``documents`` (doc_id, text): the words left, joined by a space.

    Null and empty texts have no words. Rows without an id are left whole and take nothing from others.
    Rows under one id don't take from each other.
    """
    documents = documents.select("doc_id", "text", F.pandas_udf(pack, "binary")("text").alias("packed"), F.xxhash64("text").alias("version"))
    repeats = repeated_windows(documents)
    joined = documents.join(repeats.hint("shuffle_hash"), ["doc_id", "version"], "left")
    cut = F.pandas_udf(cut_out, "n_words long, n_removed long, kept string")
    return joined.select("doc_id", cut("packed", "starts").alias("r")).select("doc_id", "r.*")


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of ``documents`` with a digest of the words that are left of it."""
    left = without_repeats(read_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
