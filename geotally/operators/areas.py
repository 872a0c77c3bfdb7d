"""Figures about places that need their surroundings: gaps, areas, trends and mixing.

Negative values are sentinels of the survey and count as missing throughout.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geotally.functions.values import TOTAL_TYPE, fips_normal, typed_value
from geotally.operators.columns import melt

POPULATION, NONCITIZENS = "b05001_001e", "b05001_006e"


def usable_value(c: str | Column) -> Column:
    """The typed value; null where it is negative."""
    value = typed_value(c)
    return F.when(value >= 0, value)


def gap_filled_series(survey: DataFrame, variables: Sequence[str] = (POPULATION, NONCITIZENS)) -> DataFrame:
    """A yearly series without gaps for every subdivision and variable.

    A year without a value lies on the straight line between its nearest neighbours.
    """
    place = ["state_fips", "county_fips", "county_subdivision"]
    known = melt(survey.where(F.col("county_subdivision").isNotNull()), [*place, "year"], list(variables), usable_value)
    known = known.where("value IS NOT NULL").groupBy(*place, "variable", "year").agg(
        F.max("value").cast("double").alias("value"))
    # A window holds one place's years.
    later = Window.partitionBy(*place, "variable").orderBy("year")
    follow = F.coalesce(F.lead(F.struct("year", "value")).over(later),
                        F.struct((F.col("year") + 1).alias("year"), F.col("value").alias("value")))
    step = (F.col("_next.value") - F.col("value")) / (F.col("_next.year") - F.col("year"))
    return (known.withColumn("_next", follow)
            .withColumn("_year", F.explode(F.sequence("year", F.col("_next.year") - 1)))
            .select(*place, "variable", F.col("_year").alias("year"),
                    (F.col("value") + step * (F.col("_year") - F.col("year"))).alias("value"),
                    (F.col("_year") != F.col("year")).alias("filled")))


def settlement_segregation(survey: DataFrame) -> DataFrame:
    """How unevenly non-citizens and citizens live, for the nation, states and counties.

    ``dissimilarity`` is the share of either group that would have to move for an even
    mix; ``isolation`` is the share of non-citizens around the average non-citizen.
    """
    people, foreign = usable_value(POPULATION), usable_value(NONCITIZENS)
    rows = survey.select("year", "state_name", "county_name", people.alias("p"), foreign.alias("n")).where("n <= p")
    none = F.lit(None).cast("string")
    level = lambda name, state, county: F.struct(
        F.lit(name).alias("level"), state.alias("state_name"), county.alias("county_name"))
    state, county = F.col("_state"), F.col("_county")
    rows = rows.withColumnsRenamed({"state_name": "_state", "county_name": "_county"}).select(
        "year", "p", "n", (F.col("p") - F.col("n")).alias("c"),
        F.explode(F.array(level("nation", none, none), level("state", state, none),
                          level("county", state, county))).alias("area"))
    sums = rows.groupBy("year", "area").agg(F.sum("n").alias("all_n"), F.sum("c").alias("all_c"))
    share = lambda part, total: F.try_divide(F.col(part).cast("double"), F.col(total).cast("double"))
    apart = F.abs(share("n", "all_n") - share("c", "all_c")) / 2
    near = share("n", "all_n") * F.coalesce(share("n", "p"), F.lit(0.0))
    return rows.join(sums, ["year", "area"]).groupBy("year", "area").agg(
        F.max("all_n").cast(TOTAL_TYPE).alias("noncitizens"), F.max("all_c").cast(TOTAL_TYPE).alias("citizens"),
        F.sum(apart).alias("dissimilarity"), F.sum(near).alias("isolation")).select(
        "area.level", "year", "area.state_name", "area.county_name", "noncitizens", "citizens", "dissimilarity",
        "isolation")


def smallest_reliable_area(survey: DataFrame, estimate: str = NONCITIZENS, margin: str = "b05001_006m",
                           limit: float = 0.25) -> DataFrame:
    """For every subdivision the smallest area around it with a reliable estimate.

    An estimate is reliable when its margin of error is at most ``limit`` of it.  The
    subdivision itself comes first, then its county and its state.
    """
    places = {"subdivision": ["year", "state_fips", "county_fips", "county_subdivision"],
              "county": ["year", "state_fips", "county_fips"], "state": ["year", "state_fips"]}
    both = usable_value(estimate).isNotNull() & usable_value(margin).isNotNull()
    rows = survey.select("year", *[fips_normal(c, w).alias(c) for c, w in (
        ("state_fips", 2), ("county_fips", 3), ("county_subdivision", 5))],
        F.when(both, usable_value(estimate)).alias("e"), F.when(both, usable_value(margin).cast("double")).alias("m"))
    # Larger areas are summed from smaller ones.
    found, sums = None, rows.groupBy(*places["subdivision"]).agg(
        F.sum("e").alias("e"), F.sum(F.col("m") * F.col("m")).alias("m2"))
    for level, keys in places.items():
        area = sums.groupBy(*keys).agg(F.sum("e").cast(TOTAL_TYPE).alias("estimate"),
                                       F.sqrt(F.sum("m2")).alias("margin"))
        good = (F.col("estimate") > 0) & (F.col("margin") <= limit * F.col("estimate").cast("double"))
        figures = F.struct(F.lit(level).alias("level"), "estimate", "margin")
        area = area.select(*keys, F.when(good, figures).alias(level))
        found = area.where("county_subdivision IS NOT NULL") if found is None else found.join(area, keys, "left")
    return found.withColumn("best", F.coalesce(*places)).select(
        *places["subdivision"], F.coalesce("best.level", F.lit("none")).alias("level"), "best.estimate", "best.margin")


def noncitizen_outlook(survey: DataFrame, last_year: int = 2022, ahead: int = 3) -> DataFrame:
    """Each state's share of non-citizens ``ahead`` years on, along its own straight trend.

    ``past_error`` tells how far such projections of the last ``ahead`` years, made from
    the years before them, were off on average.
    """
    people, foreign = usable_value(POPULATION), usable_value(NONCITIZENS)
    shares = (survey.where(F.col("year") <= last_year)
              .select("state_name", "year", people.alias("p"), foreign.alias("n"))
              .where("p IS NOT NULL AND n IS NOT NULL").groupBy("state_name", "year").agg(
                  F.try_divide(F.sum("n").cast("double"), F.sum("p").cast("double")).alias("share"))
              .where("share IS NOT NULL").withColumn("x", F.col("year") - last_year))
    past = F.when(F.col("x") <= -ahead, F.col("share"))
    line = lambda y: F.struct(F.regr_slope(y, F.col("x")).alias("slope"), F.regr_intercept(y, F.col("x")).alias("at"))
    trend = shares.groupBy("state_name").agg(
        line(F.col("share")).alias("all"), line(past).alias("old"),
        F.collect_list(F.when(F.col("x") > -ahead, F.struct("x", "share"))).alias("recent"))
    at = lambda fit, x: F.col(f"{fit}.at") + F.col(f"{fit}.slope") * x
    errors = F.transform("recent", lambda r: F.abs(r["share"] - at("old", r["x"])))
    total = F.aggregate(errors, F.lit(0.0), lambda a, b: a + b)
    return trend.where("all.slope IS NOT NULL").withColumn("_x", F.explode(F.sequence(F.lit(1), F.lit(ahead)))).select(
        "state_name", (F.col("_x") + last_year).cast("int").alias("year"), at("all", F.col("_x")).alias("share"),
        F.try_divide(total, F.size("recent").cast("double")).alias("past_error"))
