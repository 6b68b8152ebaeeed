"""The language of every text, from all the evidence there is about it.

Four kinds of evidence are combined by Bayes' rule, as sums of log probabilities:

* the text, through the frequencies of its character trigrams in each language;
* the language that the page's markup declares;
* the language that the address suffix (a path part such as ``/de/`` or a country domain) suggests;
* what else the host publishes. A host's prior is smoothed towards that of its domain, and the
  domain's towards that of the whole corpus, so that a host with few pages says little.

Declarations are often wrong, so each only multiplies the odds by a factor. The trigram counts and
the priors are grouped sums over all rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiforge.llm.common import materialise, read_table

#: Trigrams are counted by hash, so that the model has a fixed size per language.
BUCKETS = 1 << 15
SMOOTHING = 0.5
#: Neighbouring trigrams depend on each other; this much of their evidence counts.
TEXT_WEIGHT = 0.3
#: How much likelier a language is when it is declared, or suggested by the address.
DECLARED_ODDS = 20.0
ADDRESS_ODDS = 5.0
#: Pages' worth of belief in the broader group that a host or domain starts with.
PRIOR_PAGES = 10.0


def trigram_buckets(text: str) -> np.ndarray:
    """The bucket of each character trigram of a text in lower case; none under three characters."""
    c = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    mixed = c[:-2] * np.uint32(0x9E3779B1) + c[1:-1] * np.uint32(0x85EBCA6B) + c[2:] * np.uint32(0xC2B2AE35) if len(c) > 2 else c[:0]
    return (mixed ^ (mixed >> np.uint32(15))) % np.uint32(BUCKETS)


def count_trigrams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row of counts per language and task."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            if lang not in counts:
                counts[lang] = np.zeros(BUCKETS, np.int64)
            counts[lang] += np.bincount(trigram_buckets(text), minlength=BUCKETS)
    for lang, found in counts.items():
        used = np.flatnonzero(found)
        yield pd.DataFrame({"lang": lang, "bucket": used, "n": found[used]})


def text_model(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and their log trigram frequencies, from rows of (lang, text). Rows without a
    language or text teach nothing. At most ``BUCKETS`` sums a language reach the driver."""
    known = labelled.filter("lang is not null and text is not null").select("lang", "text")
    counts = materialise(known.mapInPandas(count_trigrams, "lang string, bucket int, n long")
                         .groupBy("lang", "bucket").agg(F.sum("n").alias("n")), "language-trigrams")
    languages = sorted(r.lang for r in counts.select("lang").distinct().collect())
    places = {lang: i for i, lang in enumerate(languages)}
    table = np.full((len(languages), BUCKETS), SMOOTHING)
    rows = counts.toPandas()
    table[[places[x] for x in rows["lang"]], rows["bucket"].to_numpy(int)] += rows["n"].to_numpy(float)
    return languages, np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32)


def text_evidence(spark: SparkSession, text: Column, languages: list[str], model: np.ndarray) -> Column:
    """Log likelihood of a text in each language, the best at 0; all 0 for a null or short text."""
    shared = spark.sparkContext.broadcast(np.ascontiguousarray(model.T))

    @F.pandas_udf("array<double>")
    def score(texts: pd.Series) -> pd.Series:
        table = shared.value
        sums = [table[trigram_buckets(t)].sum(axis=0, dtype=np.float64) * TEXT_WEIGHT if t else np.zeros(len(languages)) for t in texts]
        return pd.Series([s - s.max() for s in sums], dtype=object)

    return score(text)


def one_hot(value: Column, languages: list[str], odds: float) -> Column:
    """Log odds of each language from a language code such as ``de`` or ``de-AT``."""
    code = F.lower(F.substring_index(F.substring_index(value, "-", 1), "_", 1))
    return F.array(*[F.when(code == lang, float(np.log(odds))).otherwise(0.0) for lang in languages])


def normalised(logs: Column) -> Column:
    """Probabilities from log weights."""
    weights = F.transform(logs, lambda x: F.exp(x - F.array_max(logs)))
    return F.transform(weights, lambda w: w / F.aggregate(weights, F.lit(0.0), lambda a, b: a + b))


def added(left: Column | str, right: Column | str) -> Column:
    return F.zip_with(left, right, lambda a, b: a + b)


def summed(column: str, languages: list[str]) -> Column:
    return F.array(*[F.sum(F.col(column)[i]) for i in range(len(languages))])


def host_priors(pages: DataFrame, languages: list[str]) -> DataFrame:
    """``(host, pages, prior)`` from rows of (host, domain, belief): smoothed sums of beliefs.

    The host's own sum stays apart in ``seen``, so that a page can leave itself out.
    """
    hosts = pages.groupBy("host", "domain").agg(summed("belief", languages).alias("seen"), F.count("*").alias("pages"))
    hosts = materialise(hosts, "language-hosts")
    domains = hosts.groupBy("domain").agg(summed("seen", languages).alias("domain_seen"), F.sum("pages").alias("domain_pages"))
    total = hosts.agg(summed("seen", languages).alias("s"), F.sum("pages").alias("n")).first()
    flat = [((x or 0.0) + 1) / ((total.n or 0) + len(languages)) for x in (total.s or [0.0] * len(languages))]
    smooth = lambda seen, n, broad: F.zip_with(seen, broad, lambda x, p: (x + PRIOR_PAGES * p) / (n + PRIOR_PAGES))
    base = F.array(*[F.lit(float(x)) for x in flat])
    domains = domains.select("domain", smooth(F.col("domain_seen"), F.col("domain_pages"), base).alias("broad"))
    return hosts.join(domains, "domain").select("host", "seen", "pages", "broad")


def identify(rows: DataFrame, languages: list[str], model: np.ndarray) -> DataFrame:
    """Add ``language``, ``probability`` and ``text_language`` to ``rows``, a frame with the columns
    ``key`` (anything), ``text``, ``declared``, ``suggested`` and ``host``, of which any may be null.

    Without any evidence a row gets the most probable language of the whole corpus. Ties go to
    the language whose code comes first. Rows without a host share one. Without ``languages``, because
    no text is labelled, every language is null.
    """
    host = F.coalesce("host", F.lit(""))
    if not languages:
        return rows.select("key", host.alias("host"), F.lit(None).cast("string").alias("language"), F.lit(None).cast("double").alias("probability"))
    evidence = added(added(text_evidence(rows.sparkSession, F.col("text"), languages, model), one_hot(F.col("declared"), languages, DECLARED_ODDS)),
                     one_hot(F.col("suggested"), languages, ADDRESS_ODDS))
    # Only the small table of evidence is read twice, not the texts.
    known = materialise(rows.select("key", host.alias("host"), F.regexp_extract(host, r"([^.]+\.[^.]+)$|^([^.]*)$", 0).alias("domain"),
                                    evidence.alias("evidence")), "language-evidence").withColumn("belief", normalised(F.col("evidence")))
    priors = materialise(host_priors(known, languages), "language-priors")
    # The page itself is left out of its host's sum.
    prior = F.transform(F.arrays_zip(F.col("seen").alias("s"), F.col("belief").alias("b"), F.col("broad").alias("p")),
                        lambda x: F.log((F.greatest(x["s"] - x["b"], F.lit(0.0)) + PRIOR_PAGES * x["p"]) / (F.col("pages") - 1 + PRIOR_PAGES)))
    codes = F.array(*map(F.lit, languages))
    best = lambda values: F.element_at(codes, F.array_position(values, F.array_max(values)).cast("int"))
    return (known.join(priors, "host").select("key", "host", normalised(added("evidence", prior)).alias("chances"))
            .select("key", "host", best(F.col("chances")).alias("language"), F.array_max("chances").alias("probability")))


def visible_text(html: Column) -> Column:
    """A page's text without scripts, styles, comments and tags."""
    return F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", " ")


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document and every web page; ``doc_id`` or ``page_id`` is set.

    The text model learns from the documents, which have a language column. A document has no
    address or markup, and its source takes the place of the host.
    """
    docs, pages = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "pages")
    languages, model = text_model(docs)
    none = F.lit(None).cast("string")
    address = F.coalesce(F.nullif(F.regexp_extract("url", r"^[a-zA-Z]+://[^/?#]*/([a-z]{2})(?:[/?#]|$)", 1), F.lit("")),
                         F.regexp_extract("url", r"^[a-zA-Z]+://[^/?#:]*\.([a-z]{2})(?:[/?#:]|$)", 1))
    both = docs.select(F.struct("doc_id", F.lit(None).cast("long").alias("page_id")).alias("key"), "text", none.alias("declared"),
                       none.alias("suggested"), F.col("source").alias("host")).unionByName(
        pages.select(F.struct(F.lit(None).cast("long").alias("doc_id"), "page_id").alias("key"), visible_text(F.col("html")).alias("text"),
                     F.regexp_extract("html", r"(?i)<html\b[^>]*\blang\s*=\s*[\"']?([a-z]+(?:[-_][a-z0-9]+)*)", 1).alias("declared"),
                     address.alias("suggested"), F.lower(F.regexp_extract("url", r"^[a-zA-Z]+://([^/?#:]*)", 1)).alias("host")))
    return identify(both, languages, model).select("key.*", "language", "probability", "host")
