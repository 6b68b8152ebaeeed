"""Find credentials in documents, with a random forest that sorts out the false positives.

A wide net catches every long run of letters and digits, and whatever is assigned to a name such as
``password``, of any length and with any characters. Most of what it catches is harmless: numbers,
identifiers, odd words. A random forest decides, from the candidate's length, the changes between
letters and digits in it, how evenly its characters are spread, how much of it is ordinary words, the
file it is in and the words around it.

The forest learns from labelled findings. Where nobody has labelled any, ``seed_labels`` supplies those
that are beyond doubt: a random-looking value assigned to a name such as ``password`` is a secret, and
numbers and plain words are not. The forest then judges the candidates between these.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiforge.llm.common import materialise, read_table

#: Shorter values are only looked at after the name of a credential: they drown in ordinary words.
MIN_LENGTH = 16
#: An equals sign belongs to a run only as padding at its end; elsewhere it parts a name from its value.
CANDIDATE = r"()([A-Za-z0-9_+/.-]{16,}(?:={1,2}(?![A-Za-z0-9_+/=.-]))?)"
#: Names may have prefixes and suffixes, as in DB_PASSWORD, dbPassword and SECRET_KEY.
NAMES = (r"(?:(?<![A-Za-z])|(?<=[a-z])(?=[A-Z]))(?i:token|secret|passw(?:or)?d|pwd|api[_-]?key|access[_-]?key|private[_-]?key|credentials?|auth)"
         r"(?:[_-][A-Za-z0-9]+){0,3}(?![A-Za-z0-9_])")
ASSIGNMENT = NAMES + r"[\"']?\s*(?::=|=>|[:=])\s*[\"']?"
ASSIGNED = ASSIGNMENT + "$"
#: An assignment and its whole value: up to the closing quote, or else to the next white space.
NAMED_VALUE = (f"({ASSIGNMENT})" r"((?<=\")[^\"\\\n]*+(?:\\.[^\"\\\n]*+)*+(?=\")|(?<=')[^'\\\n]*+(?:\\.[^'\\\n]*+)*+(?=')|[^\s\"']\S*)")
EXAMPLE_NAMES = r"(?i)\b(?:example|dummy|sample|placeholder|test|fake|xxx+)"
#: The forest is fitted on at most so many labelled findings of each kind.
MOST_EXAMPLES = 20_000
#: A word counts as ordinary if so many documents have it.
WORD_DOCS = 3
REPLACEMENT = "[SECRET]"

FEATURES = ["length", "changes", "digit_share", "upper_share", "distinct_share", "word_share", "path_is_test", "path_depth",
            "named", "assigned", "quoted", "example_near"]


def matches(docs: DataFrame, pattern: str) -> DataFrame:
    """``(key, path, value, before, after)`` for each match of ``pattern``, whose groups are what leads to
    a value and the value, with about 40 characters before the value and 20 after it."""
    found = lambda group: F.regexp_extract_all("text", F.lit(pattern), F.lit(group))
    gaps, rest = F.split("text", pattern, -1), lambda x: F.slice(x, 2, (1 << 31) - 1)
    parts = F.arrays_zip(found(2).alias("value"), found(1).alias("lead"), gaps.alias("gap"), rest(gaps).alias("next_gap"),
                         F.concat(F.array(F.lit("")), found(0)).alias("last"), rest(found(0)).alias("next"))
    rows = docs.filter(F.col("text").rlike(pattern)).select("key", "path", F.explode(parts).alias("m")).filter("m.value != ''")
    return rows.select("key", "path", "m.value", F.right(F.concat("m.last", "m.gap", "m.lead"), F.lit(40)).alias("before"),
                       F.left(F.concat("m.next_gap", F.coalesce("m.next", F.lit(""))), F.lit(20)).alias("after"))


def candidates(docs: DataFrame) -> DataFrame:
    """``(key, path, value, before, after)`` for every occurrence of a candidate in ``docs`` (key, path, text)."""
    return matches(docs, CANDIDATE).union(matches(docs, NAMED_VALUE)).distinct()


def word_parts(value: Column) -> Column:
    """The runs of four letters or more in a value, in lower case."""
    return F.transform(F.regexp_extract_all(value, F.lit("[A-Za-z]{4,}"), F.lit(0)), lambda w: F.lower(w))


def common_words(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Those of ``wanted`` (word) that at least ``WORD_DOCS`` documents use as words of their own.

    Words are counted before they are joined, so that each task passes on a word once at most."""
    words = docs.select(F.explode(F.array_distinct(F.split(F.lower("text"), "[^a-z]+"))).alias("word")).filter(F.length("word") >= 4)
    counts = words.groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= WORD_DOCS)
    return counts.join(wanted, "word", "left_semi").select("word")


def with_features(found: DataFrame, docs: DataFrame) -> DataFrame:
    """Add the columns ``FEATURES`` to candidates."""
    parts = found.select("value", F.explode(word_parts(F.col("value"))).alias("word")).distinct()
    known = materialise(common_words(docs, materialise(parts.select("word").distinct(), "secret-words")), "secret-dictionary")
    covered = materialise(parts.join(known, "word").groupBy("value").agg(F.sum(F.length("word")).alias("covered")), "secret-coverage")
    share = lambda pattern: F.length(F.regexp_replace("value", pattern, "")) / F.length("value")
    changes = F.size(F.regexp_extract_all("value", F.lit("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])|[a-z](?=[A-Z])"), F.lit(0)))
    path = F.coalesce("path", F.lit(""))
    features = {
        "length": F.length("value"), "changes": changes / F.length("value"), "digit_share": share("[^0-9]"), "upper_share": share("[^A-Z]"),
        "distinct_share": F.size(F.array_distinct(F.split("value", ""))) / F.least(F.length("value"), F.lit(36)),
        "word_share": F.least(F.coalesce("covered", F.lit(0)) / F.length("value"), F.lit(1.0)),
        "path_is_test": path.rlike("(?i)test|example|sample|fixture|mock|docs?/").cast("int"), "path_depth": F.size(F.split(path, "/")),
        "named": F.col("before").rlike(NAMES).cast("int"), "assigned": F.col("before").rlike(r"[:=]\s*[\"']?$").cast("int"),
        "quoted": (F.col("before").rlike("[\"']$") & F.col("after").rlike("^[\"']")).cast("int"),
        "example_near": F.concat("before", F.lit(" "), "after").rlike(EXAMPLE_NAMES).cast("int"),
    }
    return found.join(covered, "value", "left").select(*found.columns, *[c.cast("double").alias(n) for n, c in features.items()])


def seed_labels(found: DataFrame) -> DataFrame:
    """Candidates whose ``label`` (1.0: secret, 0.0: harmless) is beyond doubt."""
    random = (F.col("changes") >= 0.1) & (F.col("distinct_share") >= 0.25) & (F.col("word_share") < 0.3)
    named = F.col("before").rlike(ASSIGNED)
    # A password may do without digits, so what is assigned to a name must look like a word to be harmless.
    harmless = (F.col("digit_share") == 1) | (F.col("digit_share") == 0) & (~named | (F.col("changes") == 0)) | (F.col("word_share") >= 0.6)
    label = F.when(named & random & (F.col("example_near") == 0), 1.0).when(harmless, 0.0)
    return found.withColumn("label", label).filter("label is not null")


def train(labelled: DataFrame, most: int = MOST_EXAMPLES) -> RandomForestClassificationModel | None:
    """A forest fitted on at most ``most`` findings of each label, chosen by hash; None if one label
    has none, as then there is nothing to tell apart."""
    order = F.xxhash64("value", "before")
    chosen = materialise(labelled.filter("label = 1").orderBy(order).limit(most).union(labelled.filter("label = 0").orderBy(order).limit(most)), "secret-examples")
    if chosen.select("label").distinct().count() < 2:
        return None
    forest = RandomForestClassifier(featuresCol="features", numTrees=24, maxDepth=6, seed=7, featureSubsetStrategy="sqrt", subsamplingRate=0.8)
    return forest.fit(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(chosen))


def find_secrets(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """``(key, value, score, is_secret, before)`` for every candidate in ``docs`` (key, path, text).

    ``labelled`` has the columns of ``with_features`` and a label; without it, the seed labels serve.
    A null text has no candidates and a null path counts as empty. A value that a document repeats is
    one finding, with the highest score of its occurrences. If no example of a secret exists, nothing is one.
    """
    found = materialise(with_features(materialise(candidates(docs), "secret-candidates"), docs), "secret-features")
    model = train(seed_labels(found) if labelled is None else labelled)
    if model is None:
        return found.groupBy("key", "value").agg(F.lit(0.0).alias("score"), F.lit(False).alias("is_secret"), F.max("before").alias("before"))
    scored = model.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(found))
    best = scored.groupBy("key", "value").agg(F.max(F.struct(vector_to_array("probability")[1].alias("score"), "before")).alias("best"))
    return best.select("key", "value", "best.score", (F.col("best.score") >= 0.5).alias("is_secret"), "best.before")


def without(text: Column, value: Column) -> Column:
    """``text`` with ``value`` replaced. A short value may be part of ordinary words, which stay."""
    literal = F.concat(F.lit(r"(?<![A-Za-z0-9])\Q"), F.replace(value, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E(?![A-Za-z0-9])"))
    return F.when(F.length(value) >= MIN_LENGTH, F.replace(text, value, F.lit(REPLACEMENT))).otherwise(F.regexp_replace(text, literal, F.lit(REPLACEMENT)))


def redact_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in their texts replaced by ``REPLACEMENT``; all rows and columns stay.

    Needs doc_id, text and source. ``n_chars``, if there, follows the new text.
    """
    key = lambda: F.struct(docs["doc_id"].alias("doc_id"), F.xxhash64(docs["text"]).alias("text_hash"))
    found = find_secrets(docs.select(key().alias("key"), docs["source"].alias("path"), docs["text"].alias("text")))
    # Longest first, so that no secret is broken by another that is part of it.
    values = found.filter("is_secret").groupBy("key").agg(
        F.array_sort(F.collect_set(F.struct((-F.length("value")).alias("n"), "value"))).alias("secrets"))
    values = materialise(values.select(F.col("key.doc_id").alias("secret_id"), F.col("key.text_hash").alias("secret_hash"), "secrets"), "secrets")
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), key().alias("key"))
    joined = rows.join(values, rows["key"]["doc_id"].eqNullSafe(values["secret_id"]) & (rows["key"]["text_hash"] == values["secret_hash"]), "left")
    text = F.when(F.col("secrets").isNull(), F.col("row.text")).otherwise(
        F.aggregate("secrets", F.col("row.text"), lambda t, s: without(t, s["value"])))
    new = joined.select("row", text.alias("new_text"))
    changed = {"text": F.col("new_text"), "n_chars": F.when(F.col("row.n_chars").isNotNull(), F.length("new_text").cast("long"))
               if "n_chars" in docs.columns else None}
    return new.select(*[(changed[c] if c in changed else F.col("row")[c]).alias(c) for c in docs.columns])


def scan_for_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every candidate in the documents, its score, and whether it is a secret."""
    docs = read_table(spark, tables_dir, "documents")
    found = find_secrets(docs.select(F.col("doc_id").alias("key"), F.col("source").alias("path"), "text"))
    return found.withColumnRenamed("key", "doc_id").drop("before")
