"""Conforming and merging survey extracts.

Extracts from different harvests share nine geography keys, but a numeric
round trip may have stripped FIPS zeros ('6', '51.0').  Keys are compared
in FIPS normal form and null-safely (placeholder rows carry null answer
keys on both sides), which Spark still plans as a hash or sort-merge
equi-join.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.functions.values import FIPS_WIDTHS, fips_normal, typed_value
from geotally.operators.columns import spread, variable_columns
from geotally.sources.tables import HARVEST_KEYS, SURVEY_KEYS


def normal_keys(df: DataFrame, keys: Sequence[str] = tuple(SURVEY_KEYS)) -> list[Column]:
    """The key columns with FIPS codes in normal form, keeping their names."""
    return [fips_normal(k, FIPS_WIDTHS[k]).alias(k) if k in FIPS_WIDTHS else F.col(k)
            for k in keys]


def keys_first(df: DataFrame, keys: Sequence[str] = tuple(HARVEST_KEYS)) -> DataFrame:
    """Move ``keys`` to the front; the other columns keep their order."""
    return df.select(*keys, *[c for c in df.columns if c not in keys])


def ensure_columns(df: DataFrame, columns: Sequence[str], fill: str | None = None) -> DataFrame:
    """Add each expected column that is absent, filled with ``fill`` (text)."""
    missing = {c: F.lit(fill).cast("string") for c in columns if c not in df.columns}
    return df.withColumns(missing) if missing else df


def rename_to_labels(df: DataFrame, labels: Mapping[str, str]) -> DataFrame:
    """Rename variable codes to readable labels.

    A label that would name two columns (letter case aside), be it two codes or a
    code and a column that keeps its name, gets its code appended: ``<label>_<code>``.
    """
    uses = Counter(labels.get(c, c).lower() for c in df.columns)

    def name(code: str) -> str:
        label = labels.get(code, code)
        return label if code not in labels or uses[label.lower()] == 1 else f"{label}_{code}"

    return df.toDF(*map(name, df.columns))


def subdivision_table(survey: DataFrame, labels: Mapping[str, str]) -> DataFrame:
    """Every survey row with its place and chosen variables as labelled numbers.

    ``labels`` maps variables to column names, in the order of the columns.
    """
    unknown = [v for v in labels if v not in variable_columns(survey)]
    if unknown or not labels:
        raise ValueError(f"unknown variables: {unknown}" if unknown else "no variables given")
    return rename_to_labels(survey.select(
        *HARVEST_KEYS, "county_subdivision", *[typed_value(v).alias(v) for v in labels]), labels)


def combine_extracts(parts: Sequence[DataFrame], keys: Sequence[str] = tuple(SURVEY_KEYS),
                     expected: Sequence[str] = (), fill: str | None = None) -> DataFrame:
    """All rows of several extracts in one table, matched by column name.

    Keys come first and in FIPS normal form.  A column that an extract lacks is null
    in its rows; ``expected`` columns that no extract has are added with ``fill``.
    """
    out = None
    for part in parts:
        part = part.select(*normal_keys(part, keys), *[c for c in part.columns if c not in keys])
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return keys_first(ensure_columns(out, expected, fill), keys)


def merge_extracts(a: DataFrame, b: DataFrame, keys: Sequence[str] = tuple(SURVEY_KEYS),
                   overlap: str = "suffix", suffixes: tuple[str, str] = ("_x", "_y")) -> DataFrame:
    """Inner join of two extracts on their keys, FIPS normalised, null-safe.

    Repeated keys multiply, as in any relational join.  Variables held by
    both sides come out as ``<name>_x`` / ``<name>_y`` (``overlap='suffix'``)
    or as one column taking ``a``'s value unless it is null
    (``overlap='coalesce'``).
    """
    keys = list(keys)
    left = a.select(*normal_keys(a, keys), *[c for c in a.columns if c not in keys]).alias("a")
    right = b.select(*normal_keys(b, keys), *[c for c in b.columns if c not in keys]).alias("b")
    cond = [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys]
    return left.join(right, cond, "inner").select(
        *_merged_columns(a.columns, b.columns, keys, overlap, suffixes))


def _merged_columns(a: Sequence[str], b: Sequence[str], keys: Sequence[str], overlap: str,
                    suffixes: tuple[str, str]) -> list[Column]:
    """The keys, then the variables of the joined sides ``a`` and ``b``."""
    out = [F.col(f"a.{k}").alias(k) for k in keys]
    for side, columns, other, suffix in (("a", a, b, suffixes[0]), ("b", b, a, suffixes[1])):
        for c in columns:
            if c in keys:
                continue
            if c not in other:
                out.append(F.col(f"{side}.{c}"))
            elif overlap != "coalesce":
                out.append(F.col(f"{side}.{c}").alias(c + suffix))
            elif side == "a":
                out.append(F.coalesce(F.col(f"a.{c}"), F.col(f"b.{c}")).alias(c))
    return out


#: Column of a stored extract that holds its whole key in normal form.
MERGE_KEY = "_merge_key"


def store_for_merging(extract: DataFrame, table: str, buckets: int = 64,
                      keys: Sequence[str] = tuple(SURVEY_KEYS)) -> None:
    """Store an extract as the catalog table ``table``, dealt into buckets by its key.

    Extracts stored with as many buckets merge without moving a row.  Take as many as
    keep a bucket of the largest extract within a task's memory.
    """
    rows = extract.select(*normal_keys(extract, keys), *[c for c in extract.columns if c not in keys])
    # Control characters keep nulls and neighbouring texts apart.
    key = F.concat_ws("\u0001", *[F.coalesce(F.col(k).cast("string"), F.lit("\u0002")) for k in keys])
    # One sorted file per bucket, which the sort before a merge passes over quickly.
    (rows.withColumn(MERGE_KEY, key).repartition(buckets, MERGE_KEY)
     .write.mode("overwrite").bucketBy(buckets, MERGE_KEY).sortBy(MERGE_KEY).saveAsTable(table))


def merge_stored(spark: SparkSession, a: str, b: str, keys: Sequence[str] = tuple(SURVEY_KEYS),
                 overlap: str = "suffix", suffixes: tuple[str, str] = ("_x", "_y")) -> DataFrame:
    """:func:`merge_extracts` of two tables written by :func:`store_for_merging`."""
    left, right = spark.table(a), spark.table(b)
    joined = left.alias("a").join(right.alias("b"), F.col(f"a.{MERGE_KEY}") == F.col(f"b.{MERGE_KEY}"))
    columns = lambda df: [c for c in df.columns if c != MERGE_KEY]
    return joined.select(*_merged_columns(columns(left), columns(right), keys, overlap, suffixes))


def extract_overlap_report(a: DataFrame, b: DataFrame,
                           keys: Sequence[str] = tuple(SURVEY_KEYS)) -> DataFrame:
    """Per year, distinct normalised keys found in one extract only or in both.

    Instead of a full outer join with null-safe conditions, both key sets
    are tagged and unioned, then grouped once by key (nulls group together):
    a single shuffle of de-duplicated keys.
    """
    keys = list(keys)
    ka = a.select(*normal_keys(a, keys), F.lit(True).alias("in_a"), F.lit(False).alias("in_b"))
    kb = b.select(*normal_keys(b, keys), F.lit(False).alias("in_a"), F.lit(True).alias("in_b"))
    per_key = ka.unionByName(kb).groupBy(*keys).agg(
        F.max("in_a").alias("in_a"), F.max("in_b").alias("in_b"))
    a_, b_ = F.col("in_a"), F.col("in_b")

    def n(cond):
        return F.count(F.when(cond, 1)).cast("bigint")

    return per_key.groupBy("year").agg(
        n(a_).alias("keys_a"), n(b_).alias("keys_b"), n(a_ & b_).alias("keys_both"),
        n(a_ & ~b_).alias("keys_a_only"), n(b_ & ~a_).alias("keys_b_only"))


def merged_variable_disagreement(a: DataFrame, b: DataFrame,
                                 variables: Sequence[str] | None = None,
                                 keys: Sequence[str] = tuple(SURVEY_KEYS)) -> DataFrame:
    """Merged row pairs whose typed values of a shared variable differ.

    Only the keys and the shared variables enter the join.  Two nulls agree;
    a null and a number differ.
    """
    keys = list(keys)
    if variables is None:
        variables = [c for c in variable_columns(a) if c in b.columns]
    variables = list(variables)
    left = a.select(*keys, *variables)
    right = b.select(*keys, *variables)
    merged = merge_extracts(left, right, keys)
    pairs = F.array(*[F.struct(F.lit(v).alias("variable"),
                               typed_value(f"{v}_x").alias("value_a"),
                               typed_value(f"{v}_y").alias("value_b")) for v in variables])
    long = merged.select(*keys, F.inline(pairs))
    return long.where(~F.col("value_a").eqNullSafe(F.col("value_b")))


def survey_unpivot_long(extract: DataFrame) -> DataFrame:
    """Wide extract → one row per (row, estimate) pairing estimate and margin.

    Rows where both the estimate and its margin are null are dropped.  A
    pure map: no shuffle.
    """
    lower = {c.lower(): c for c in extract.columns}
    pairs = [(c, lower.get(c.lower()[:-1] + "m")) for c in variable_columns(extract)
             if c.lower().endswith("e")]
    items = F.array(*[F.struct(F.lit(e).alias("variable"), F.col(e).alias("estimate"),
                               (F.col(m) if m else F.lit(None).cast("string")).alias("margin"))
                      for e, m in pairs])
    keys = [fips_normal("state_fips", 2).alias("state_fips"),
            fips_normal("county_fips", 3).alias("county_fips"),
            fips_normal("county_subdivision", 5).alias("county_subdivision")]
    # Melt the raw text, then type each long column once.
    long = (extract.select("year", *keys, "state_name", "county_name", F.inline(items))
            .withColumn("estimate", typed_value("estimate"))
            .withColumn("margin", typed_value("margin")))
    return long.where(F.col("estimate").isNotNull() | F.col("margin").isNotNull())


SUBDIVISION_KEY = ["year", "state_fips", "county_fips", "county_subdivision"]


def _one_row_per_key(df: DataFrame, variables: Sequence[str], tag: str) -> DataFrame:
    """Per subdivision key (FIPS normal form): its least and greatest row.

    The key is clear on this side when both are the same row (null fields
    compare equal), i.e. all its rows are copies; plain min/max aggregates
    combine map-side, so copies never pile up in one task.
    """
    keyed = df.where(F.col("county_subdivision").isNotNull()).select(
        *normal_keys(df, SUBDIVISION_KEY), F.struct(*variables).alias("_row"))
    out = keyed.groupBy(*SUBDIVISION_KEY).agg(F.min("_row").alias("_lo"),
                                               F.max("_row").alias("_hi"))
    return out.select(*SUBDIVISION_KEY, F.col("_lo").eqNullSafe(F.col("_hi")).alias(f"_{tag}_clear"),
                      F.col("_lo").alias(f"_{tag}"))


def compare_harvests(landed: DataFrame, extract: DataFrame, variables: Sequence[str],
                     years: Sequence[int] | None = None) -> DataFrame:
    """Per (year, state, variable): how the two harvests' subdivisions compare.

    Keys are (year, state_fips, county_fips, county_subdivision) in FIPS
    normal form; only ``years`` (default: those present in ``landed``) are
    compared, as a filter pushed into the extract's scan.  A key is
    ambiguous on a side that holds several distinct rows for it.  For keys
    on both sides and clear on both, a variable is ``equal`` when the typed
    values agree (two nulls agree) and ``different`` otherwise.  Keys on one
    side only are counted per (year, state) and repeated on each variable's
    row.
    """
    variables = list(variables)
    if years is None:
        years = sorted(r[0] for r in landed.select("year").distinct().collect())
    a = _one_row_per_key(landed.where(F.col("year").isin(*years)), variables, "l")
    cells = extract.where(F.col("year").isin(*years)).select(*SUBDIVISION_KEY, *variables)
    b = _one_row_per_key(spread(cells), variables, "e")
    both = a.join(b, SUBDIVISION_KEY, "full_outer")
    in_l, in_e = F.col("_l_clear").isNotNull(), F.col("_e_clear").isNotNull()
    clear = F.col("_l_clear") & F.col("_e_clear")
    pairs = F.array(*[F.struct(F.lit(v).alias("variable"),
                               typed_value(F.col("_l")[v]).alias("a"),
                               typed_value(F.col("_e")[v]).alias("b")) for v in variables])
    cells = both.select("year", "state_fips", in_l.alias("in_l"), in_e.alias("in_e"),
                        F.coalesce(clear, F.lit(False)).alias("clear"), F.inline(pairs))

    def n(cond):
        return F.count(F.when(cond, 1)).cast("bigint")

    same = F.col("a").eqNullSafe(F.col("b"))
    on_both = F.col("in_l") & F.col("in_e")
    return cells.groupBy("year", "state_fips", "variable").agg(
        n(on_both).alias("subdivisions_both"),
        n(on_both & F.col("clear") & same).alias("equal"),
        n(on_both & F.col("clear") & ~same).alias("different"),
        n(on_both & ~F.col("clear")).alias("ambiguous"),
        n(F.col("in_l") & ~F.col("in_e")).alias("landed_only"),
        n(F.col("in_e") & ~F.col("in_l")).alias("extract_only"))
