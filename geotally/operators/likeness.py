"""Likeness between variables and between counties.

Both jobs do their arithmetic on whole blocks of rows inside tasks; what leaves a task is
one small row per pair of variables, or nothing but the counties themselves.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotally.operators.areas import usable_value
from geotally.operators.columns import estimate_columns, melt, spread

PAIR_SUMS = ("a int, b int, n long, a1 double, b1 double, a2 double, b2 double, ab double, "
             "a_low double, a_high double, b_low double, b_high double")


def _pair_sums(centre: np.ndarray):
    """Sums over the rows of a task for every pair of columns, each less its ``centre``."""
    first, second = (np.array(side) for side in zip(*combinations(range(len(centre)), 2), strict=True))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(centre)
        sums = np.zeros((4, size, size))
        low, high = np.full((size, size), np.inf), np.full((size, size), -np.inf)
        for batch in batches:
            flat = batch.column("cells").flatten().to_numpy(zero_copy_only=False).astype(float)
            cells = flat.reshape(-1, size) - centre
            known = ~np.isnan(cells)
            value, here = np.where(known, cells, 0.0), known.astype(float)
            sums += np.stack([here.T @ here, value.T @ here, (value ** 2).T @ here, value.T @ value])
            for j in range(size):  # least and greatest of every column where column j is known
                rows = cells[known[:, j]]
                if len(rows):
                    low[:, j] = np.fmin(low[:, j], np.fmin.reduce(rows))
                    high[:, j] = np.fmax(high[:, j], np.fmax.reduce(rows))
        n, one, two, both = sums
        yield pa.RecordBatch.from_arrays([
            pa.array(first, pa.int32()), pa.array(second, pa.int32()), pa.array(n[first, second].astype(np.int64)),
            *[pa.array(m) for m in (one[first, second], one[second, first], two[first, second], two[second, first],
                                    both[first, second], low[first, second], high[first, second],
                                    low[second, first], high[second, first])]],
            [field.split()[0] for field in PAIR_SUMS.split(", ")])
    return run


def variable_correlations(survey: DataFrame, variables: Sequence[str] | None = None) -> DataFrame:
    """Pearson's correlation of every pair of variables, each over the rows that have both."""
    names = sorted(variables or estimate_columns(survey))
    long = melt(spread(survey.select(*names)), [], names, usable_value)
    means = {r["variable"]: float(r["mean"] or 0)
             for r in long.groupBy("variable").agg(F.avg("value").alias("mean")).collect()}
    # Sums around the mean lose no digits to the size of the numbers.
    centre = np.array([means.get(n, 0.0) for n in names])
    cells = spread(survey.select(*names)).select(
        F.transform(F.array(*names), lambda c: usable_value(c).cast("double")).alias("cells"))
    total = lambda c: F.sum(c).alias(c)
    sums = cells.mapInArrow(_pair_sums(centre), PAIR_SUMS).groupBy("a", "b").agg(
        *map(total, ("n", "a1", "b1", "a2", "b2", "ab")),
        F.min("a_low").alias("a_low"), F.max("a_high").alias("a_high"),
        F.min("b_low").alias("b_low"), F.max("b_high").alias("b_high"))
    both = F.col("ab") - F.col("a1") * F.col("b1") / F.col("n")
    spread_of = lambda one, two: F.col(two) - F.col(one) * F.col(one) / F.col("n")
    varied = (F.col("n") > 1) & (F.col("a_low") < F.col("a_high")) & (F.col("b_low") < F.col("b_high"))
    ratio = both / F.sqrt(spread_of("a1", "a2") * spread_of("b1", "b2"))
    name = F.array(*map(F.lit, names))
    return sums.select(
        name[F.col("a")].alias("variable_a"), name[F.col("b")].alias("variable_b"), F.col("n").alias("compared_rows"),
        F.when(varied, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), ratio))).alias("correlation"))


def county_types(survey: DataFrame, year: int = 2022, types: int = 5, tries: int = 8) -> DataFrame:
    """Counties sorted into ``types`` by the birthplace and citizenship of their people.

    The best of several k-means groupings is kept, each run until no county moves.
    """
    parts = [f"b05001_{n:03d}e" for n in range(2, 7)]
    county = ["state_fips", "county_fips"]
    sums = survey.where(F.col("year") == year).groupBy(*county).agg(
        *[F.coalesce(F.sum(usable_value(p)).cast("double"), F.lit(0.0)).alias(p) for p in parts])
    everyone = sum((F.col(p) for p in parts[1:]), F.col(parts[0]))
    shares = [f"share_{p[7:10]}" for p in parts]
    profiles = sums.where(everyone > 0).select(
        *county, *[(F.col(p) / everyone).alias(s) for p, s in zip(parts, shares, strict=True)]).withColumn(
            "features", array_to_vector(F.array(*shares))).orderBy(*county).checkpoint()
    distinct = profiles.select(*shares).distinct().limit(types).count()
    if distinct < 2:
        grouped = profiles.withColumn("type", F.lit(0))
    else:
        fit = lambda seed: KMeans(k=distinct, maxIter=200, tol=0.0, seed=seed, predictionCol="type").fit(profiles)
        model = min((fit(seed) for seed in range(tries)), key=lambda m: (-len([s for s in m.summary.clusterSizes if s]),
                                                                         m.summary.trainingCost))
        grouped = model.transform(profiles)
    means = grouped.groupBy("type").agg(*[F.avg(s).alias(f"_{s}") for s in shares])
    away = sum(((F.col(s) - F.col(f"_{s}")) ** 2 for s in shares[1:]), (F.col(shares[0]) - F.col(f"_{shares[0]}")) ** 2)
    return grouped.join(means, "type").select(*county, *shares, "type", F.sqrt(away).alias("distance"))
