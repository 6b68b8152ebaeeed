"""Score whole documents with a gated recurrent language model.

The network reads symbols: the most frequent words each have their own, and all other words share one
by their ending. Its output is factored by class: it first predicts the class of the next symbol, then
the symbol within that class, so that a step costs two small softmaxes. Which word of a symbol it is
follows from the word counts of the whole training corpus, so every word has a probability, words
never seen included.

The network is trained by truncated backpropagation: gradients stop at the window's start, the state
does not. Scoring carries the state through all windows too, so a long document's probability is that
of the whole document.

It reads every training document once, in rounds over a part of them each. A round's documents are dealt
into shares of similar size by hash. Every share goes on from the same weights in a task of its own, and the
next round begins at their average.

The counts come from all training documents. They are too many to hand to every task, so only the
frequent words travel to the text, and the rare words of a text travel to their counts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zlib
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiforge.llm.common import ascii_lower_bytes, materialise, read_table

END = b" "  # no word: words hold no white space
#: Words whose counts every task gets.
FREQUENT_WORDS = 30_000
CLASSES, CLASS_SIZE = 16, 16
#: Symbols of single words; the others stand for the endings of all remaining words.
SINGLE = 128
HIDDEN = 16
WINDOW, ROUNDS, RATE = 32, 4, 0.01
#: Documents that are read side by side: as many as leave a share this many updates, up to a limit.
LANES, UPDATES = 256, 240
#: Training tokens that one task takes in a round, about.
SHARE_TOKENS = 2_000_000
#: Shares that are averaged in one task before the driver gets the result.
AVERAGED = 32
UNSEEN = 0.1


def ending_symbol(word: bytes) -> int:
    return SINGLE + zlib.crc32(word[-2:]) % (CLASSES * CLASS_SIZE - SINGLE)


def tokens_of(text: str | None) -> list[bytes]:
    return [*ascii_lower_bytes(text or "").split(), END]


class Vocabulary(dict):
    """The place of each frequent word; for others a negative number that tells their symbol."""

    def __init__(self, words: list[bytes]):
        super().__init__((w, i) for i, w in enumerate(words))
        self.symbols = np.array([i if i < SINGLE else ending_symbol(w) for i, w in enumerate(words)], np.int64)

    def __missing__(self, word: bytes) -> int:
        return -1 - ending_symbol(word)

    def places(self, tokens: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, tokens), np.int64, len(tokens))

    def symbols_at(self, places: np.ndarray) -> np.ndarray:
        return np.where(places >= 0, self.symbols[np.maximum(places, 0)], -1 - places)


def log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=-1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=-1, keepdims=True))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class GatedModel:
    """One gated recurrent layer between symbols and a class-factored output."""

    def __init__(self, seed: int = 3):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.standard_normal(shape) * 0.1).astype(np.float32)
        self.weights = {
            "inputs": draw(CLASSES * CLASS_SIZE, 3 * HIDDEN), "state": draw(HIDDEN, 3 * HIDDEN),
            "classes": draw(HIDDEN, CLASSES), "class_bias": draw(CLASSES), "members": draw(CLASSES, HIDDEN, CLASS_SIZE), "member_bias": draw(CLASSES, CLASS_SIZE)}

    def step(self, h: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, ...]:
        """The next state, and what its gradient needs: reset, update, candidate and recurrent sums."""
        x, u = self.weights["inputs"][symbols], h @ self.weights["state"]
        gates = sigmoid(x[:, :2 * HIDDEN] + u[:, :2 * HIDDEN])
        reset, update = gates[:, :HIDDEN], gates[:, HIDDEN:]
        new = np.tanh(x[:, 2 * HIDDEN:] + reset * u[:, 2 * HIDDEN:])
        return new + update * (h - new), reset, update, new, u[:, 2 * HIDDEN:]

    def log_chances(self, h: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Natural log probability of each symbol after each state."""
        groups, member = symbols // CLASS_SIZE, symbols % CLASS_SIZE
        out = log_softmax(h @ self.weights["classes"] + self.weights["class_bias"])[np.arange(len(h)), groups]
        for g in range(CLASSES):
            at = np.flatnonzero(groups == g)
            if len(at):
                out[at] += log_softmax(h[at] @ self.weights["members"][g] + self.weights["member_bias"][g])[np.arange(len(at)), member[at]]
        return out

    def gradients(self, h: np.ndarray, symbols: np.ndarray, starts: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Gradients over one window of (steps, lanes), and the state that goes on to the next.
        ``starts`` marks the first tokens of documents, where the state begins at zero."""
        w, states, kept = self.weights, [], []
        for t in range(len(symbols)):
            h = h * ~starts[t][:, None]
            states.append(h)
            h, *rest = self.step(h, symbols[t])
            kept.append(rest)
        flat, target = np.concatenate(states), symbols.ravel()
        groups, member = target // CLASS_SIZE, target % CLASS_SIZE
        grad = {k: np.zeros_like(v) for k, v in w.items()}
        error = np.exp(log_softmax(flat @ w["classes"] + w["class_bias"]))
        error[np.arange(len(flat)), groups] -= 1
        grad["classes"], grad["class_bias"] = flat.T @ error, error.sum(axis=0)
        back = error @ w["classes"].T
        for g in range(CLASSES):
            at = np.flatnonzero(groups == g)
            if len(at):
                error = np.exp(log_softmax(flat[at] @ w["members"][g] + w["member_bias"][g]))
                error[np.arange(len(at)), member[at]] -= 1
                grad["members"][g], grad["member_bias"][g] = flat[at].T @ error, error.sum(axis=0)
                back[at] += error @ w["members"][g].T
        back = back.reshape(len(symbols), -1, HIDDEN)
        later, inner, outer = np.zeros_like(h), [], []
        for t in range(len(symbols) - 1, -1, -1):
            reset, update, new, recurrent = kept[t]
            d_new = later * (1 - update) * (1 - new * new)
            d_update = later * (states[t] - new) * update * (1 - update)
            d_reset = d_new * recurrent * reset * (1 - reset)
            outer.append(np.concatenate([d_reset, d_update, d_new], axis=1))
            inner.append(np.concatenate([d_reset, d_update, d_new * reset], axis=1))
            later = (later * update + inner[-1] @ w["state"].T + back[t]) * ~starts[t][:, None]
        grad["state"] = flat.T @ np.concatenate(inner[::-1])
        order = np.argsort(target, kind="stable")
        found, first = np.unique(target[order], return_index=True)
        grad["inputs"][found] = np.add.reduceat(np.concatenate(outer[::-1])[order], first)
        return {k: v / target.size for k, v in grad.items()}, h

    def fit_round(self, documents: list[np.ndarray], done: int, first: dict[str, np.ndarray], second: dict[str, np.ndarray]) -> None:
        """One round of Adam after ``done`` others, with its moments ``first`` and ``second``. The documents
        follow each other in lanes; the first ones also fill the end of the last lane."""
        flow = np.concatenate(documents)
        starts = np.zeros(len(flow), bool)
        starts[np.cumsum([0, *map(len, documents[:-1])])] = True
        lanes = min(LANES, max(1, len(flow) // (WINDOW * UPDATES)))
        steps = -(-len(flow) // lanes)
        flow, starts = (np.resize(x, steps * lanes).reshape(lanes, steps).T.copy() for x in (flow, starts))
        starts[0] = True
        windows = -(-steps // WINDOW)
        h = np.zeros((lanes, HIDDEN), np.float32)
        for n, t in enumerate(range(0, steps, WINDOW), done * windows + 1):
            grad, h = self.gradients(h, flow[t:t + WINDOW], starts[t:t + WINDOW])
            rate = RATE * (1 - 0.9 * n / (ROUNDS * windows))
            for k, g in grad.items():
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g * g - second[k])
                self.weights[k] -= (rate * (first[k] / (1 - 0.9 ** n)) / (np.sqrt(second[k] / (1 - 0.99 ** n)) + 1e-6)).astype(np.float32)

    def score(self, documents: list[np.ndarray]) -> np.ndarray:
        """Natural log probability of each document's symbols. All documents advance together, the
        longest first, so that those still running are always the first lanes."""
        lengths = np.array([len(d) for d in documents])
        order = np.argsort(-lengths, kind="stable")
        ends = lengths[order]
        out, h = np.zeros(len(documents)), np.zeros((len(documents), HIDDEN), np.float32)
        for begin in range(0, int(ends[0]) if len(ends) else 0, WINDOW):
            running = int(np.searchsorted(-ends, -begin, "left"))
            window = np.zeros((WINDOW, running), np.int64)
            for lane in range(running):
                part = documents[order[lane]][begin:begin + WINDOW]
                window[:len(part), lane] = part
            states, symbols, lanes = [], [], []
            for t in range(WINDOW):
                n = int(np.searchsorted(-ends, -(begin + t), "left"))
                if not n:
                    break
                states.append(h[:n].copy())
                symbols.append(window[t, :n])
                lanes.append(np.arange(n))
                h[:n] = self.step(h[:n], window[t, :n])[0]
            found = self.log_chances(np.concatenate(states), np.concatenate(symbols))
            out[order[:running]] += np.bincount(np.concatenate(lanes), found, running)
        return out


def is_held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 10 == 0, F.lit(False))


def count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        counts: Counter = Counter()
        for text in batch["text"]:
            counts.update(tokens_of(text))
        yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})


def symbol_totals(vocabulary: Vocabulary):
    """Per symbol, how often its words occur and how many they are."""

    def total(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((CLASSES * CLASS_SIZE, 2), np.int64)
        for batch in batches:
            symbols = vocabulary.symbols_at(vocabulary.places([*batch["word"]]))
            np.add.at(sums, symbols, np.column_stack([batch["n"], np.ones(len(batch), np.int64)]))
        yield pd.DataFrame({"symbol": range(len(sums)), "n": sums[:, 0], "words": sums[:, 1]})

    return total


def encode(vocabulary: Vocabulary):
    """The symbols of each document, one byte each."""

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            symbols = [vocabulary.symbols_at(vocabulary.places(tokens_of(t))).astype(np.uint8).tobytes() for t in batch["text"]]
            yield pd.DataFrame({"place": batch["place"], "symbols": symbols})

    return encoded


def packed(parts: list[dict[str, np.ndarray]]) -> np.ndarray:
    return np.concatenate([v.ravel() for part in parts for v in part.values()])


def unpacked(state: np.ndarray) -> list[dict[str, np.ndarray]]:
    """Weights and both moments from one row of numbers."""
    parts, at = [], 0
    for _ in range(3):
        parts.append({})
        for name, like in GatedModel().weights.items():
            parts[-1][name] = state[at:at + like.size].reshape(like.shape).astype(np.float32)
            at += like.size
    return parts


def train_share(state: np.ndarray, done: int):
    """One round over the documents of a share, from ``state`` on."""

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"place": [], "symbols": []}), *(b for b in batches if len(b))])
        if len(rows):
            documents = [np.frombuffer(x, np.uint8).astype(np.int64) for x in rows.sort_values(["place", "symbols"])["symbols"]]
            model = GatedModel()
            model.weights, first, second = unpacked(state)
            model.fit_round(documents, done, first, second)
            share = TaskContext.get().partitionId()
            yield pd.DataFrame({"share": [share], "team": [share // AVERAGED], "n": [sum(map(len, documents))], "state": [packed([model.weights, first, second]).tobytes()]})

    return fit


def average(shares: pd.DataFrame) -> pd.DataFrame:
    """One row for all, in which each share counts by its tokens."""
    total, n = 0.0, shares["n"].sum()
    for row in shares.sort_values("share").itertuples():
        total = total + np.frombuffer(row.state, np.float32) * (row.n / n)
    return pd.DataFrame({"share": [shares["share"].min()], "team": [0], "n": [n], "state": [total.astype(np.float32).tobytes()]})


def train(training: DataFrame, vocabulary: Vocabulary, n_tokens: int) -> GatedModel:
    """The network after ``ROUNDS`` rounds, which together read all of ``training`` (doc_id, text) once."""
    symbols = materialise(training.select(F.xxhash64("doc_id").alias("place"), "text").mapInPandas(encode(vocabulary), "place long, symbols binary"), "model-symbols")
    shares = -(-max(n_tokens, 1) // (ROUNDS * SHARE_TOKENS))
    turn, share = F.pmod("place", F.lit(ROUNDS)), F.pmod(F.shiftright("place", 8), F.lit(shares)).cast("int")
    columns, model = "share long, team long, n long, state binary", GatedModel()
    nothing = {k: np.zeros_like(v) for k, v in model.weights.items()}
    state = packed([model.weights, nothing, nothing])
    for done in range(ROUNDS):
        dealt = symbols.filter(turn == done).repartitionById(shares, share)
        teams = dealt.mapInPandas(train_share(state, done), columns).groupBy("team").applyInPandas(average, columns).toPandas()
        if len(teams):
            state = np.frombuffer(average(teams)["state"][0], np.float32)
    model.weights = unpacked(state)[0]
    return model


def score_documents(docs: DataFrame) -> DataFrame:
    """``(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score)`` for ``docs`` (doc_id,
    text): log10 probabilities by word counts alone and by the model.

    Documents learn from those not held out. A null or empty text is a single end token. Repeated rows
    are scored each, and counted each. If all documents are held out, every word is unseen.
    """
    spark = docs.sparkSession
    training = docs.filter(~is_held_out(F.col("doc_id")))
    counts = materialise(training.select("text").mapInPandas(count_words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")), "model-counts")
    frequent = counts.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toPandas()
    vocabulary = Vocabulary([bytes(w) for w in frequent["word"]] or [END])
    known = frequent["n"].to_numpy(float) if len(frequent) else np.zeros(1)
    symbols = counts.mapInPandas(symbol_totals(vocabulary), "symbol int, n long, words long").groupBy("symbol").agg(F.sum("n").alias("n"), F.sum("words").alias("words")).toPandas()
    totals = np.zeros((CLASSES * CLASS_SIZE, 2))
    totals[symbols["symbol"]] = symbols[["n", "words"]]
    all_tokens, all_words = (int(x) for x in totals.sum(axis=0))
    room = totals[:, 0] + UNSEEN * (totals[:, 1] + (np.arange(len(totals)) >= SINGLE))
    shares = np.log10(np.maximum(room, UNSEEN))

    model = train(training, vocabulary, all_tokens)
    shared = spark.sparkContext.broadcast((vocabulary.symbols, [*vocabulary], known, shares, model.weights))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        _, words, known, shares, weights = shared.value
        vocabulary, model = Vocabulary(words), GatedModel()
        model.weights = weights
        logs = np.log10(known + UNSEEN)
        for batch in batches:
            documents, rows = [], []
            for text in batch["text"]:
                tokens = tokens_of(text)
                places = vocabulary.places(tokens)
                documents.append(vocabulary.symbols_at(places).astype(np.int16))
                seen = places[places >= 0]
                rows.append((len(tokens), int((known[seen] > 0).sum()), logs[seen].sum(), -shares[documents[-1]].sum(), [tokens[i] for i in np.flatnonzero(places < 0)]))
            out = pd.DataFrame(rows, columns=["n_tokens", "n_known", "counts", "model", "rare"])
            out["model"] += model.score(documents) / np.log(10)
            out.insert(0, "doc_id", batch["doc_id"].array)
            yield out

    scored = materialise(docs.select("doc_id", "text").mapInPandas(score, "doc_id long, n_tokens long, n_known long, counts double, model double, rare array<binary>")
                         .withColumn("row", F.monotonically_increasing_id()), "model-scores")
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts, "word", "left").groupBy("row").agg(
        F.count("n").alias("rare_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + UNSEEN)).alias("rare_counts"))
    whole = F.col("counts") + F.coalesce("rare_counts", F.lit(0.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(all_tokens).cast("long").alias("train_tokens"),
        (whole - F.col("n_tokens") * float(np.log10(all_tokens + UNSEEN * (all_words + 1)))).alias("base_score"), (whole + F.col("model")).alias("score"))


def score_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log probability of every whole document."""
    return score_documents(read_table(spark, tables_dir, "documents"))
