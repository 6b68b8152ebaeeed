"""Exact token counts of every prefix of a text, for a byte-level BPE vocabulary.

Truncating to a token budget, or asking how many tokens the first n characters take, would
normally encode the text again for every question. Here one pass stores the count of every
prefix, as the change from each character to the next (one byte each), so that any such
question is a running sum.

The counts come from dynamic programming. The encoding of a prefix ends in exactly one token,
and what stands before that token is the encoding of a shorter prefix: the token that fits is
the one that the merge rules leave apart from the last token of that shorter prefix. So the
count of a prefix is one more than that of the shorter one. Words repeat a lot, so the steps of
each word are kept by word.
"""

from __future__ import annotations

import json
import os

import numpy as np
import pandas as pd
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiforge.llm.common import Memo, read_table

#: How byte-level BPE cuts a text into words before merging.
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TOKEN_LIMIT = 1024
#: Up to this many bytes, the prefixes of a word are remembered for other words.
SHARED_PREFIX = 32
#: The rank and parts of a single byte, which no merge makes.
UNMADE = (-1, b"", b"")


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files, and its byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class PrefixCounter:
    """Counts the tokens of every prefix of a text, in characters."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            data = json.load(file)
        to_byte = byte_characters()
        raw = lambda token: bytes(to_byte[c] for c in token)
        specials = [t["content"] for t in data.get("added_tokens", [])]
        self.tokens = {raw(t) for t in data["model"]["vocab"] if t not in specials}
        self.longest = max(map(len, self.tokens))
        pairs = (m.split(" ") if isinstance(m, str) else m for m in data["model"]["merges"])
        self.ranks = {(raw(a), raw(b)): i for i, (a, b) in enumerate(pairs)}
        self.made = {a + b: (i, a, b) for (a, b), i in self.ranks.items()}
        self.cut = regex.compile(PRE_TOKEN)
        self.space, self.wide_space = regex.compile(r"\s"), regex.compile(r"\s\s")
        self.special = regex.compile("|".join(map(regex.escape, sorted(specials, key=len, reverse=True)))) if specials else None
        self.is_whole = Memo(lambda token: len(self.merge(token)) == 1)
        self.stays_apart = Memo(self._stays_apart)
        self.ending = Memo(self._ending)
        self.steps = Memo(self._steps)

    def merge(self, data: bytes) -> list[bytes]:
        """The tokens of a short run of bytes, by merging the best-ranked pair again and again."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, i = min((self.ranks.get(pair, 1 << 60), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 60:
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _stays_apart(self, pair: tuple[bytes, bytes]) -> bool:
        """Whether the merge rules leave two tokens apart when they stand side by side.

        Undo the merges of both, latest first, and look at the two pieces that touch at each
        moment: they would have joined if their own merge ranks before those that used them up.
        """
        left, right = pair
        left_until = right_until = len(self.ranks)
        while True:
            rank = self.ranks.get((left, right))
            if rank is not None and rank < left_until and rank <= right_until:
                return False
            left_since, right_since = self.made.get(left, UNMADE), self.made.get(right, UNMADE)
            if left_since is right_since is UNMADE:
                return True
            if left_since[0] > right_since[0]:
                left_until, left = left_since[0], left_since[2]
            else:
                right_until, right = right_since[0], right_since[1]

    def byte_counts(self, word: bytes) -> list[int]:
        """Token counts of the prefixes of one word, from length 0."""
        if len(word) <= SHARED_PREFIX:  # words share their beginnings
            return [0, *[self.ending[word[:end]] >> 8 for end in range(1, len(word) + 1)]]
        counts, lengths = [0], [0]
        for end in range(1, len(word) + 1):
            for start in range(max(0, end - self.longest), end):
                token = word[start:end]
                if token in self.tokens and (self.stays_apart[word[start - lengths[start]:start], token] if start else self.is_whole[token]):
                    counts.append(counts[start] + 1)
                    lengths.append(end - start)
                    break
        return counts

    def _ending(self, prefix: bytes) -> int:
        """The token count of a short prefix, times 256, plus the length of its last token."""
        if prefix in self.tokens and self.is_whole[prefix]:
            return 256 + len(prefix)
        for start in range(1, len(prefix)):
            token = prefix[start:]
            if token in self.tokens:
                before = self.ending[prefix[:start]]
                if self.stays_apart[prefix[start - (before & 255):start], token]:
                    return (before & ~255) + 256 + len(token)
        raise ValueError(f"the vocabulary has no token that ends {prefix!r}")

    def _steps(self, word: str) -> bytes:
        """The change of the count with each character of a word, one signed byte each."""
        if word[0] == "'" and len(word) == 3:
            counts = [0, *(self.plain_count(word[:i]) for i in range(1, 4))]  # 're is one piece, but 'r is two
        else:
            data = word.encode("utf-8", "replace")
            counts = self.byte_counts(data)
            if len(data) > len(word):  # keep the ends of characters
                counts = [n for n, following in zip(counts, [*data, 0]) if following & 0xC0 != 0x80]
        return bytes([(after - before) & 255 for before, after in zip(counts, counts[1:])])

    def plain_count(self, text: str) -> int:
        return sum(self.byte_counts(w.encode("utf-8", "replace"))[-1] for w in self.cut.findall(text))

    def plain_steps(self, text: str) -> bytes:
        """Steps of a text without special tokens."""
        found = self.cut.findall(text)
        if not self.wide_space.search(text):
            return b"".join(map(self.steps.__getitem__, found))
        steps = [*map(self.steps.__getitem__, found)]
        # White space before a word gives its last character to the word, or sets it apart. A text
        # that ends there still has the run as one piece: move the change on by one character.
        for i, (run, following) in enumerate(zip(found, found[1:])):
            if self.space.match(run[-1]) and self.space.match(following):
                split = int(np.frombuffer(steps[i + 1], np.int8)[0])
                joined = self.plain_count(run + following[0]) - self.plain_count(run)
                steps[i + 1] = self.shift(steps[i + 1], 0, joined - split)
                if len(following) > 1:
                    steps[i + 1] = self.shift(steps[i + 1], 1, split - joined)
                elif i + 2 < len(found):
                    steps[i + 2] = self.shift(steps[i + 2], 0, split - joined)
        return b"".join(steps)

    @staticmethod
    def shift(steps: bytes, at: int, by: int) -> bytes:
        own = np.frombuffer(steps, np.int8).copy()
        own[at] += by
        return own.tobytes()

    def prefix_steps(self, text: str) -> bytes:
        """One signed byte per character: how much the token count changes when the text grows
        by it. Sum the first n for the tokens of the first n characters."""
        if self.special is None or not (hits := [*self.special.finditer(text)]):
            return self.plain_steps(text)
        out, at = [], 0
        for hit in hits:
            # Up to its last character a special token is ordinary text, joined to what precedes.
            piece = text[at:hit.end() - 1]
            steps = np.frombuffer(self.plain_steps(piece), np.int8).astype(np.int64)
            before = self.plain_count(text[at:hit.start()])
            out += [steps.astype(np.int8).tobytes(), np.int8(before + 1 - steps.sum()).tobytes()]
            at = hit.end()
        return b"".join([*out, self.plain_steps(text[at:])])


_counters: dict[str, PrefixCounter] = {}


def counter(path: str) -> PrefixCounter:
    """One counter per Python worker, so that what it remembers serves all its tasks."""
    if path not in _counters:
        _counters[path] = PrefixCounter(path)
    return _counters[path]


def prefix_token_steps(spark: SparkSession, text: Column, tokenizer_path: str) -> Column:
    """A binary column with one signed byte per character of ``text`` (null: empty): the change
    of the exact token count. ``tokenizer_path`` names a byte-level BPE file in JSON; Spark sends
    it to every executor."""
    spark.sparkContext.addFile(tokenizer_path)
    name = os.path.basename(tokenizer_path)

    @F.pandas_udf("binary")
    def steps(texts: pd.Series) -> pd.Series:
        count = counter(SparkFiles.get(name))
        return pd.Series([count.prefix_steps(t) if t else b"" for t in texts], dtype=object)

    return steps(text)


def answers(steps: Column, budget: int) -> Column:
    """From the steps of a prefix table: ``n_tokens``, the tokens of the whole text, and
    ``budget_chars``, the length of its longest prefix within ``budget`` tokens."""

    @F.pandas_udf("n_tokens long, budget_chars long")
    def answer(batch: pd.Series) -> pd.DataFrame:
        rows = []
        for data in batch:
            counts = np.cumsum(np.frombuffer(data or b"", np.int8), dtype=np.int64)
            fits = np.flatnonzero(counts <= budget)
            rows.append((int(counts[-1]) if len(counts) else 0, int(fits[-1]) + 1 if len(fits) else 0))
        return pd.DataFrame(rows, columns=["n_tokens", "budget_chars"])

    return answer(steps)


def count_document_tokens(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Tokens of every whole document, and how much of it fits ``TOKEN_LIMIT`` tokens.

    A null or empty text has no tokens. Repeated rows are counted each. ``tokenizer_path``
    defaults to ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, tables_dir, "documents")
    told = answers(prefix_token_steps(spark, F.col("text"), path), TOKEN_LIMIT)
    return docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), told.alias("told")).select(
        "doc_id", "n_bytes", "told.n_tokens", (F.col("told.n_tokens") > TOKEN_LIMIT).alias("over_limit"), "told.budget_chars")
