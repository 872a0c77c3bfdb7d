"""Correlations against pandas, and county types against what grouping promises."""

import numpy as np
import pandas as pd
import pytest

from geotally.operators import likeness
from geotally.sources.tables import read_table


def test_correlations_equal_those_of_pandas(spark):
    draw = np.random.default_rng(3)
    base = draw.normal(1e6, 10, 300)
    table = pd.DataFrame({"a_001e": base, "b_001e": 2 * base, "c_001e": -base, "d_001e": draw.normal(5, 2, 300),
                          "e_001e": 7.0, "f_001e": np.nan}).round(4)
    table.loc[:50, "d_001e"] = np.nan
    text = table.astype(str).replace("nan", "NA")
    text.loc[60, "d_001e"] = "-666666666"
    table.loc[60, "d_001e"] = np.nan
    table = table.where(table >= 0)
    got = likeness.variable_correlations(spark.createDataFrame(text).repartition(5)).collect()
    assert len(got) == 15
    for row in got:
        both = table[[row.variable_a, row.variable_b]].dropna()
        assert row.compared_rows == len(both)
        constant = len(both) < 2 or (both.nunique() == 1).any()
        assert row.correlation == (None if constant else pytest.approx(both.corr().iloc[0, 1], abs=1e-9))


def test_counties_lie_nearest_to_their_own_type(spark, medium):
    counties = likeness.county_types(read_table(spark, medium, "extract_b")).toPandas()
    shares = counties.filter(like="share_").to_numpy()
    means = np.stack([shares[counties["type"] == t].mean(0) for t in sorted(counties["type"].unique())])
    away = np.sqrt(((shares[:, None] - means) ** 2).sum(-1))
    assert len(means) == 5 and (counties["distance"] <= away.min(1) + 1e-6).mean() >= 0.99


def test_fewer_distinct_counties_than_types(spark):
    rows = [(2022, "01", f"{n:03d}", "10", "5" if n % 2 else "0", "0", "NA", "1") for n in range(6)]
    columns = ["year", "state_fips", "county_fips", *(f"b05001_{n:03d}e" for n in range(2, 7))]
    found = likeness.county_types(spark.createDataFrame(rows, columns)).collect()
    assert len({r["type"] for r in found}) == 2 and max(r.distance for r in found) < 1e-9
    same = likeness.county_types(spark.createDataFrame(rows[:1], columns)).collect()
    assert [r["type"] for r in same] == [0]
