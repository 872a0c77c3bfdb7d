"""Merging extracts null-safely, with normalised FIPS codes (invented rows)."""

import pytest

from geotally.operators import conform
from geotally.sources.tables import SURVEY_KEYS

KEYS = ", ".join(f"{k} {'int' if k == 'year' else 'string'}" for k in SURVEY_KEYS)

# Invented rows: one real subdivision and one placeholder (null answer keys).
A = [(2020, "6", "Alder", "3", "Lake County, Alder", "G0600300001", "6.0", "3.0", "1.0",
      "10.0", "5"),
     (2020, "6", "Alder", "5", "Oak County, Alder", None, None, None, None, None, None)]
B = [(2020, "06", "Alder", "003", "Lake County, Alder", "G0600300001", "06", "003", "00001",
      "11", "x"),
     (2020, "06", "Alder", "005", "Oak County, Alder", None, None, None, None, "NA", "NA")]


def frames(spark):
    a = spark.createDataFrame(A, KEYS + ", b05001_001e string, b05001_005e string")
    b = spark.createDataFrame(B, KEYS + ", b05001_001e string, b05003_001e string")
    return a, b


def test_placeholder_rows_survive_merge_once(spark):
    a, b = frames(spark)
    m = conform.merge_extracts(a, b)
    assert m.count() == 2
    assert set(m.columns) >= {"b05001_001e_x", "b05001_001e_y", "b05001_005e", "b05003_001e"}


def test_coalesce_overlap(spark):
    a, b = frames(spark)
    m = conform.merge_extracts(a, b, overlap="coalesce")
    assert "b05001_001e" in m.columns and "b05001_001e_x" not in m.columns


def test_repeated_keys_multiply(spark):
    a, b = frames(spark)
    assert conform.merge_extracts(a.unionByName(a), b).count() == 4


def test_overlap_report(spark):
    a, b = frames(spark)
    r = conform.extract_overlap_report(a, b).first()
    assert (r["keys_a"], r["keys_b"], r["keys_both"], r["keys_a_only"], r["keys_b_only"]) == (
        2, 2, 2, 0, 0)


def test_disagreement_treats_two_nulls_as_equal(spark):
    a, b = frames(spark)
    rows = conform.merged_variable_disagreement(a, b, ["b05001_001e"]).collect()
    # 10.0 vs 11 differ; null vs 'NA' (both null when typed) agree.
    assert [(r["geo_id"], str(r["value_a"]), str(r["value_b"])) for r in rows] == [
        ("G0600300001", "10.0000", "11.0000")]


def test_merge_restores_a_column_split(spark):
    a, _ = frames(spark)
    left = a.select(*SURVEY_KEYS, "b05001_001e")
    right = a.select(*SURVEY_KEYS, "b05001_005e")
    m = conform.merge_extracts(left, right)
    assert sorted(m.columns) == sorted(a.columns) and m.count() == a.count()


def test_rename_to_labels_keeps_names_distinct(spark):
    a, _ = frames(spark)
    out = conform.rename_to_labels(a, {"b05001_001e": "Citizenship", "b05001_005e": "Citizenship"})
    assert "Citizenship_b05001_001e" in out.columns and "Citizenship_b05001_005e" in out.columns


def test_subdivision_table_labels_never_clash(spark):
    a, _ = frames(spark)
    out = conform.subdivision_table(a, {"b05001_005e": "Year", "b05001_001e": "people"})
    assert out.columns[-2:] == ["Year_b05001_005e", "people"]
    assert out.count() == a.count() and dict(out.dtypes)["people"] == "decimal(24,4)"
    for labels in ({}, {"b09999_001e": "absent"}, {"state_fips": "state"}):
        with pytest.raises(ValueError):
            conform.subdivision_table(a, labels)


def test_keys_first_and_ensure_columns(spark):
    a, _ = frames(spark)
    moved = conform.keys_first(a.select("b05001_001e", *SURVEY_KEYS))
    assert moved.columns[:5] == SURVEY_KEYS[:5]
    filled = conform.ensure_columns(a, ["b09999_001e"], fill="NA")
    assert filled.select("b09999_001e").distinct().collect()[0][0] == "NA"


def test_combined_extracts_match_columns_by_name(spark):
    a = spark.createDataFrame([("1", 2020, "6.0")], "x string, year int, state_fips string")
    b = spark.createDataFrame([("06", 2021, "2")], "state_fips string, year int, y string")
    out = conform.combine_extracts([a, b], ["year", "state_fips"], expected=["z"], fill="NA")
    assert out.columns == ["year", "state_fips", "x", "y", "z"]
    assert sorted(map(tuple, out.collect())) == [(2020, "06", "1", None, "NA"),
                                                 (2021, "06", None, "2", "NA")]
