"""Difficulty model: features, scaler, k-means fit, assignment, labels, silhouette.

A model is a small table with one row per (language, cluster): the centre in
standardised units and the language's scaler (mean and population deviation of
distance and length). Assignment broadcasts that table (its size is checked) as
one row per language holding an array of centres, and picks the nearest centre
with ``array_min`` over (distance, cluster) structs, so ties go to the lower
cluster and no row is multiplied by the number of centres.

Fitting reads weighted distinct feature points: equal points from different words are
counted rather than repeated. All languages, folds and starts are fitted in one loop.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexiforge.operators.ranking import top_k_per_group
from lexiforge.schemas import EASY, HARD, MEDIUM, MODEL_COLUMNS


def store_points(word_store: DataFrame) -> DataFrame:
    """Published words as feature points: language from the set word column, floats
    widened to double."""
    return word_store.select(
        "record_id",
        F.when(F.col("german").isNotNull(), F.lit("de")).otherwise(F.lit("en")).alias("language"),
        F.coalesce("german", "english").alias("word"),
        F.col("similarity_score").cast("double").alias("similarity_score"),
        F.col("number_char").cast("double").alias("number_char"))


def feature_points(enriched: DataFrame) -> DataFrame:
    """Weighted distinct (language, similarity_score, number_char) points."""
    return (enriched.groupBy("language", "similarity_score", "number_char")
            .agg(F.count(F.lit(1)).alias("n_rows")))


def scaler(points: DataFrame, weight: str | None = "n_rows") -> DataFrame:
    """Per language: n, means and population deviations of both features."""
    w = F.col(weight) if weight else F.lit(1)
    s, l = F.col("similarity_score").cast("double"), F.col("number_char").cast("double")
    agg = points.groupBy("language").agg(
        F.sum(w).cast("long").alias("n"),
        F.sum(w * s).alias("_s1"), F.sum(w * s * s).alias("_s2"),
        F.sum(w * l).alias("_l1"), F.sum(w * l * l).alias("_l2"))
    n = F.col("n").cast("double")
    mean_s, mean_l = F.col("_s1") / n, F.col("_l1") / n
    var_s = F.greatest(F.col("_s2") / n - mean_s * mean_s, F.lit(0.0))
    var_l = F.greatest(F.col("_l2") / n - mean_l * mean_l, F.lit(0.0))
    return agg.select("language", "n", mean_s.alias("mean_similarity"), F.sqrt(var_s).alias("std_similarity"),
                      mean_l.alias("mean_length"), F.sqrt(var_l).alias("std_length"))


def exact_scaler(points: DataFrame, weight: str | None = "n_rows") -> DataFrame:
    """Scaler with the deviation computed around the mean (two passes), which avoids
    the cancellation of the one-pass sum of squares."""
    first = scaler(points, weight).select("language", "n", "mean_similarity", "mean_length")
    w = F.col(weight) if weight else F.lit(1)
    joined = points.join(F.broadcast(first), "language")
    ds = F.col("similarity_score").cast("double") - F.col("mean_similarity")
    dl = F.col("number_char").cast("double") - F.col("mean_length")
    second = joined.groupBy("language").agg(
        F.first("n").alias("n"), F.first("mean_similarity").alias("mean_similarity"),
        F.first("mean_length").alias("mean_length"),
        F.sum(w * ds * ds).alias("_vs"), F.sum(w * dl * dl).alias("_vl"))
    n = F.col("n").cast("double")
    return second.select("language", "n", "mean_similarity", F.sqrt(F.col("_vs") / n).alias("std_similarity"),
                         "mean_length", F.sqrt(F.col("_vl") / n).alias("std_length"))


def standardise(x: Column, mean: Column, std: Column) -> Column:
    """(x - mean) / std, and 0 for a zero deviation."""
    return F.when(std == 0, F.lit(0.0)).otherwise((x - mean) / std)


def centre_table(model: DataFrame) -> DataFrame:
    """One row per language: scaler and the array of (cluster, z_similarity, z_length)."""
    return model.groupBy("language").agg(
        F.first("mean_similarity").alias("mean_similarity"), F.first("std_similarity").alias("std_similarity"),
        F.first("mean_length").alias("mean_length"), F.first("std_length").alias("std_length"),
        F.array_sort(F.collect_list(F.struct("cluster", "z_similarity", "z_length"))).alias("centres"))


def assign(points: DataFrame, model: DataFrame, similarity: str = "similarity_score",
           length: str = "number_char") -> DataFrame:
    """Add ``cluster`` and ``distance`` (to the nearest centre, standardised space).
    Rows of a language without a model are dropped."""
    centres = F.broadcast(centre_table(model))
    joined = points.join(centres, "language")
    zs = standardise(F.col(similarity).cast("double"), F.col("mean_similarity"), F.col("std_similarity"))
    zl = standardise(F.col(length).cast("double"), F.col("mean_length"), F.col("std_length"))
    joined = joined.withColumn("_zs", zs).withColumn("_zl", zl)
    best = F.array_min(F.transform("centres", lambda c: F.struct(
        F.sqrt(F.pow(F.col("_zs") - c["z_similarity"], 2) + F.pow(F.col("_zl") - c["z_length"], 2))
        .alias("distance"), c["cluster"].alias("cluster"))))
    return (joined.withColumn("_best", best)
            .withColumn("cluster", F.col("_best.cluster").cast("int"))
            .withColumn("distance", F.col("_best.distance"))
            .drop("_best", "_zs", "_zl", "centres", "mean_similarity", "std_similarity",
                  "mean_length", "std_length"))


def cluster_labels(model: DataFrame, short_is_easy: bool = False) -> DataFrame:
    """(language, cluster, difficulty): clusters ranked by centre sum (ties: higher
    z_similarity, higher z_length, lower cluster); the largest sum is EASY and the
    smallest HARD, or the reverse with ``short_is_easy``."""
    w = Window.partitionBy("language").orderBy(
        (F.col("z_similarity") + F.col("z_length")).desc(), F.col("z_similarity").desc(),
        F.col("z_length").desc(), F.col("cluster").asc())
    ranked = (model.select("language", "cluster", "z_similarity", "z_length")
              .withColumn("_r", F.row_number().over(w))
              .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("language"))))
    top, bottom = (HARD, EASY) if short_is_easy else (EASY, HARD)
    label = (F.when(F.col("_r") == 1, F.lit(top)).when(F.col("_r") == F.col("_n"), F.lit(bottom))
             .otherwise(F.lit(MEDIUM)))
    return ranked.select("language", F.col("cluster").cast("int").alias("cluster"), label.alias("difficulty"))


def label(points_with_cluster: DataFrame, model: DataFrame, short_is_easy: bool = False) -> DataFrame:
    labels = F.broadcast(cluster_labels(model, short_is_easy))
    return points_with_cluster.join(labels, ["language", "cluster"], "left")


# --------------------------------------------------------------------------- fitting


# Starts of each k-means fit; the one with the lowest inertia is kept.
STARTS = 12
# Feature points per language from which the starts are chosen. The fit itself reads all points.
START_POINTS = 4096
FEATURES = ["similarity_score", "number_char"]


class NotEnoughPoints(ValueError):
    """A language has fewer distinct feature points than clusters."""


class Fit(NamedTuple):
    """One k-means problem: a language's points, all of them or all but those of one fold."""

    language: str
    fold: int | None
    mean: np.ndarray
    std: np.ndarray

    def scaled(self, x: np.ndarray) -> np.ndarray:
        return np.where(self.std > 0, (x - self.mean) / np.where(self.std > 0, self.std, 1), 0.0)


def plan_fits(points: DataFrame, folds: int = 0) -> list[Fit]:
    """The fits of all languages in ``points``; with ``folds``, one for each fold that is left out.

    The deviations are taken around each language's overall mean, which avoids cancellation."""
    centre = exact_scaler(points).select("language", "mean_similarity", "mean_length")
    w, s, l = F.col("n_rows"), F.col("similarity_score") - F.col("mean_similarity"), F.col("number_char") - F.col("mean_length")
    fold = F.col("fold") if folds else F.lit(0)
    rows = (points.join(F.broadcast(centre), "language").groupBy("language", fold.alias("fold"), "mean_similarity", "mean_length")
            .agg(*[F.sum(x.cast("double")) for x in (w, w * s, w * l, w * s * s, w * l * l)]).orderBy("language", "fold").collect())
    fits = []
    for language in sorted({r["language"] for r in rows}):
        own = [r for r in rows if r["language"] == language]
        for left_out in range(folds) if folds else [None]:
            sums = np.sum([list(r)[4:] for r in own if r["fold"] != left_out] or [[0.0] * 5], axis=0)
            if sums[0]:
                shift = sums[1:3] / sums[0]
                fits.append(Fit(language, left_out, np.array(list(own[0])[2:4]) + shift, np.sqrt(np.maximum(sums[3:] / sums[0] - shift ** 2, 0))))
    return fits


def _starts(points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """``k`` of the points, each drawn in proportion to its squared distance from those before it."""
    chosen, chance = [], weights.astype(float)
    for _ in range(k):
        if not chance.sum():
            raise NotEnoughPoints(f"need at least {k} distinct feature points, found {len(chosen)}")
        chosen.append(points[rng.choice(len(points), p=chance / chance.sum())])
        chance = weights * np.min([((points - c) ** 2).sum(axis=1) for c in chosen], axis=0)
    return np.array(chosen)


def _assign_and_sum(points: DataFrame, fits: list[Fit], centres: np.ndarray, held_out: bool = False) -> np.ndarray:
    """Per fit, start and cluster: weight, weighted sums of both features and inertia of the points nearest to it."""
    n_fits, starts, k, _ = centres.shape

    def partial(batches):
        sums = np.zeros((n_fits, starts, k, 4))
        for batch in batches:
            for i, fit in enumerate(fits):
                rows = batch[(batch["language"] == fit.language) & ((batch["fold"] == fit.fold) == held_out)]
                x, w = fit.scaled(rows[FEATURES].to_numpy(float)), rows["n_rows"].to_numpy(float)
                for j in range(starts):
                    squares = ((x[:, None] - centres[i, j]) ** 2).sum(axis=2)
                    nearest = squares.argmin(axis=1)
                    for column, value in enumerate((w, w * x[:, 0], w * x[:, 1], w * squares.min(axis=1))):
                        sums[i, j, :, column] += np.bincount(nearest, value, k)
        yield pd.DataFrame({"at": np.arange(sums.size), "total": sums.ravel()})

    rows = points.mapInPandas(partial, "at long, total double").groupBy("at").agg(F.sum("total").alias("total")).toPandas()
    out = np.zeros(centres.shape[:3] + (4,))
    out.ravel()[rows["at"]] = rows["total"]
    return out


def fit_jointly(points: DataFrame, fits: list[Fit], k: int = 3, limits: Sequence[int] = (300,)) -> dict[int, np.ndarray]:
    """The centres of every fit, in its standardised units, after at most as many steps as each of ``limits``.

    All languages, folds and starts move together: a step is one pass over the points and one aggregation,
    so the number of jobs doesn't grow with them. ``points`` has language, fold, both features and n_rows."""
    sample = top_k_per_group(points.groupBy("language", *FEATURES).agg(F.sum("n_rows").alias("n_rows")), ["language"],
                             [F.xxhash64(*FEATURES), *map(F.col, FEATURES)], START_POINTS).toPandas()
    rng = np.random.default_rng(11)
    centres = np.zeros((len(fits), STARTS, k, 2))
    for i, fit in enumerate(fits):
        own = sample[sample["language"] == fit.language]
        centres[i] = [_starts(fit.scaled(own[FEATURES].to_numpy(float)), own["n_rows"].to_numpy(float), k, rng) for _ in range(STARTS)]

    found = {}
    for step in range(1, max(limits) + 1):
        sums = _assign_and_sum(points, fits, centres)
        weight = sums[..., :1]
        moved = np.where(weight > 0, sums[..., 1:3] / np.maximum(weight, 1e-300), centres)
        still = np.abs(moved - centres).max(initial=0) < 1e-10
        centres = moved
        best = centres[np.arange(len(fits)), np.where((weight[..., 0] > 0).all(axis=2), sums[..., 3].sum(axis=2), np.inf).argmin(axis=1)]
        found |= {n: best for n in limits if n == step or (still and n > step)}
        if still:
            break
    return found


def model_table(spark: SparkSession, fits: list[Fit], centres: np.ndarray) -> DataFrame:
    rows = [(fit.language, i, *map(float, c), *(float(x) for pair in zip(fit.mean, fit.std) for x in pair))
            for fit, own in zip(fits, centres) for i, c in enumerate(own)]
    types = {"language": "string", "cluster": "int"}
    return spark.createDataFrame(rows, ", ".join(f"{c} {types.get(c, 'double')}" for c in MODEL_COLUMNS))


def fit_models(points: DataFrame, k: int = 3, max_iter: int = 300) -> DataFrame:
    """One model per language on weighted points, as a table of centres."""
    points = points.select("language", F.lit(-1).alias("fold"), *FEATURES, "n_rows")
    fits = plan_fits(points)
    if not fits:
        raise NotEnoughPoints("no training rows")
    return model_table(points.sparkSession, fits, fit_jointly(points, fits, k, [max_iter])[max_iter])


def cross_validate(points: DataFrame, folds: int, limits: Sequence[int], k: int = 3) -> list[tuple[str, int, int, float]]:
    """(language, limit, fold, score) for each fold left out; the score is the negative inertia of its points."""
    fits = plan_fits(points, folds)
    found = fit_jointly(points, fits, k, limits)
    inertia = _assign_and_sum(points, fits, np.stack([found[n] for n in limits], axis=1), held_out=True)[..., 3].sum(axis=2)
    return [(fit.language, int(n), fit.fold, -float(inertia[i, j])) for i, fit in enumerate(fits) for j, n in enumerate(limits)]


def summarise_model(model: DataFrame, points: DataFrame) -> DataFrame:
    """Model rows with each cluster's size (weighted) and name."""
    assigned = assign(points, model)
    sizes = assigned.groupBy("language", "cluster").agg(F.sum("n_rows").cast("long").alias("size"))
    names = cluster_labels(model)
    return (model.join(sizes, ["language", "cluster"], "left").join(names, ["language", "cluster"])
            .withColumn("size", F.coalesce("size", F.lit(0)).cast("long")))


def held_out_inertia(points: DataFrame, model: DataFrame) -> DataFrame:
    """Per language: weighted sum of squared distances to the nearest centre."""
    assigned = assign(points, model)
    return assigned.groupBy("language").agg(
        F.sum(F.col("n_rows") * F.col("distance") * F.col("distance")).alias("inertia"))


# --------------------------------------------------------------------------- silhouette

# Terms of a Chebyshev series on [0, 1]; with lengths at least 1 apart its error is near 1e-15.
_TERMS = 24
# Slices of [0, 1] in which points of equal length are sorted, so that no task sorts them all.
_SLICES = 1024


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _distance_series(gap: pd.Series, moments: pd.Series) -> pd.Series:
    """The summed distance from (x, 0) to a group of points at height ``gap``, as a series in x."""
    angles = np.pi * (np.arange(_TERMS) + 0.5) / _TERMS
    nodes = (np.cos(angles) + 1) / 2
    transform = np.cos(np.outer(np.arange(_TERMS), angles)) * 2 / _TERMS
    transform[0] /= 2
    kernels = {g: transform @ np.hypot(nodes[:, None] - nodes, g) @ transform.T for g in gap.unique()}
    return pd.Series([kernels[g] @ np.asarray(m) for g, m in zip(gap, moments)], dtype=object)


def silhouette(points: DataFrame, x: str = "x", y: str = "y", weight: str = "w") -> DataFrame:
    """Mean silhouette per language of weighted points (language, cluster, x, y, w) with Euclidean
    distances, for x in [0, 1] and whole numbers y.

    The work grows with the number of points, not of pairs. Points of another y are at least 1 away,
    where the distance is so smooth that a short series in x gives it to double precision: a cluster's
    points of one y act through a few sums. Among points of the same y the distance is the difference
    in x, which running sums over sorted x give.

    Per point: a = mean distance to the rest of its cluster, b = least mean distance to another
    non-empty cluster, s = (b - a) / max(a, b), 0 for a lone point.
    Returns language, n, n_clusters, silhouette (NULL below two clusters)."""
    pts = points.select("language", F.col("cluster").cast("int").alias("cluster"), F.col(x).cast("double").alias("x"),
                        F.col(y).cast("double").alias("y"), F.col(weight).cast("double").alias("w"))
    pts = (pts.groupBy("language", "cluster", "x", "y").agg(F.sum("w").alias("w"))
           .withColumn("slice", F.floor(F.col("x") * _SLICES)))
    clusters = [r["cluster"] for r in pts.select("cluster").distinct().collect()]  # as few as the model has

    def of(cluster: int, value: Column) -> Column:
        return F.sum(F.when(F.col("cluster") == cluster, value).otherwise(0.0))

    # Same y: weights and weighted x below a point less those above it, first by slice, then within it.
    w, wx = F.col("w"), F.col("w") * F.col("x")
    level = Window.partitionBy("language", "y")
    below = level.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = pts.groupBy("language", "y", "slice").agg(
        *[of(c, v).alias(f"{name}_{c}") for c in clusters for name, v in (("w", w), ("wx", wx))])
    slices = slices.select("language", "y", "slice", *[
        (2 * F.coalesce(F.sum(f"{name}_{c}").over(below), F.lit(0.0)) - F.sum(f"{name}_{c}").over(level)).alias(f"{name}_{c}")
        for c in clusters for name in ("w", "wx")])
    inside = Window.partitionBy("language", "y", "slice").orderBy("x").rowsBetween(Window.unboundedPreceding, 0)
    near = pts.select("*", *[(2 * of(c, v).over(inside)).alias(f"in_{name}_{c}") for c in clusters
                             for name, v in (("w", w), ("wx", wx))]).join(slices, ["language", "y", "slice"])

    # Another y: one series per (language, y, cluster), from the sums of every other y.
    angle = F.acos(F.least(F.greatest(2 * F.col("x") - 1, F.lit(-1.0)), F.lit(1.0)))
    moments = pts.withColumn("angle", angle).groupBy("language", "y", "cluster").agg(
        F.array(*[F.sum(F.col("w") * F.cos(F.col("angle") * m)) for m in range(_TERMS)]).alias("moments"))
    others = moments.withColumnRenamed("y", "other")
    series = (moments.select("language", "y").distinct().join(others, "language").where("y != other")
              .select("language", "y", "cluster", _distance_series(F.abs(F.col("y") - F.col("other")), "moments").alias("s")))
    series = series.groupBy("language", "y").agg(*[
        F.array(*[of(c, F.col("s")[m]) for m in range(_TERMS)]).alias(f"far_{c}") for c in clusters])

    sizes = pts.groupBy("language").agg(F.sum("w").cast("long").alias("n"), F.count_distinct("cluster").cast("int").alias("n_clusters"),
                                        *[of(c, w).alias(f"n_{c}") for c in clusters])
    terms = F.transform(F.sequence(F.lit(0), F.lit(_TERMS - 1)), lambda m: F.cos(m * F.col("angle")))
    joined = (near.join(series, ["language", "y"], "left").join(F.broadcast(sizes), "language")
              .withColumn("angle", angle).withColumn("terms", terms))

    def distance_sum(c: int) -> Column:
        same_y = (F.col("x") * (F.col(f"w_{c}") + F.col(f"in_w_{c}")) - F.col(f"wx_{c}") - F.col(f"in_wx_{c}"))
        far = F.aggregate(F.zip_with(f"far_{c}", "terms", lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b)
        return F.greatest(same_y, F.lit(0.0)) + F.coalesce(far, F.lit(0.0))

    scored = joined.select("language", "cluster", "w", "n", "n_clusters", *[f"n_{c}" for c in clusters],
                           *[distance_sum(c).alias(f"sum_{c}") for c in clusters])
    none = F.lit(None).cast("double")
    own_n = F.coalesce(none, *[F.when(F.col("cluster") == c, F.col(f"n_{c}")) for c in clusters])
    own_sum = F.coalesce(none, *[F.when(F.col("cluster") == c, F.col(f"sum_{c}")) for c in clusters])
    b = F.least(none, none, *[F.when((F.col("cluster") != c) & (F.col(f"n_{c}") > 0), F.col(f"sum_{c}") / F.col(f"n_{c}"))
                              for c in clusters])
    scored = scored.select("language", "w", "n", "n_clusters", own_n.alias("own_n"), b.alias("b"),
                           F.when(own_n > 1, own_sum / (own_n - 1)).alias("a"))
    s = (F.when((F.col("own_n") <= 1) | (F.greatest("a", "b") == 0), F.lit(0.0))
         .otherwise((F.col("b") - F.col("a")) / F.greatest("a", "b")))
    return (scored.groupBy("language", "n", "n_clusters").agg((F.sum(F.col("w") * s) / F.sum("w")).alias("_s"))
            .select("language", "n", "n_clusters", F.when(F.col("n_clusters") >= 2, F.col("_s")).alias("silhouette")))
