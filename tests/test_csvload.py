"""Delivered CSV files: whole records are loaded, broken ones kept word for word."""

import csv
import io
import os
import random

import pytest

from geotally.sources import csvload

HEADER = ["year", "county_name", "value"]


def write(folder, name, records, header=HEADER, end="\n"):
    with open(os.path.join(folder, name), "w", newline="", encoding="utf-8") as file:
        file.write(end.join([",".join(header), *records]) + end)


def as_csv(cells):
    out = io.StringIO()
    csv.writer(out, lineterminator="").writerow(cells)
    return out.getvalue()


def made_up_records(count, seed):
    """Records with commas, quotes, blank edges and line feeds, some a cell too long or short."""
    draw = random.Random(seed)
    texts = ["Elm County", " padded ", "a,b", 'say "so"', "two\nlines", "\n\n", "", "é\n\"x\",\ny", "NA"]
    return [as_csv([str(n), *(draw.choice(texts) for _ in range(draw.choice([1, 2, 2, 2, 2, 3])))]) for n in range(count)]


def expected(records):
    for record in records:
        cells = next(csv.reader(io.StringIO(record, newline="")))
        if len(cells) == 3:
            yield (*(c or None for c in cells), "loaded", None)
        else:
            yield (None, None, None, "surplus" if len(cells) > 3 else "short", record)


@pytest.mark.parametrize("split", ["128m", "97", "31"])
def test_records_survive_wherever_files_are_split(spark, scratch, split):
    files = {f"{n}.csv": made_up_records(60, n) for n in range(3)}
    for name, records in files.items():
        write(scratch, name, records)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        got = csvload.load_csv(spark, scratch).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    want = [(*row, name) for name, records in files.items() for row in expected(records)]
    assert sorted(((*row[:-1], os.path.basename(row.file)) for row in got), key=str) == sorted(want, key=str)


def test_tables_line_ends_and_headers(spark, scratch):
    os.mkdir(f"{scratch}/in")
    write(f"{scratch}/in", "a.csv", ["2020,x,1", "2021,y"], end="\r\n")
    got = csvload.load_with_quarantine(spark, f"{scratch}/in", f"{scratch}/out")
    assert {(r.year, r["value"], r.verdict, r.record) for r in got.collect()} == {
        ("2020", "1", "loaded", None), (None, None, "short", "2021,y")}
    assert spark.read.parquet(f"{scratch}/out/table=quarantine").select("file", "verdict").first().file.endswith("a.csv")
    assert spark.read.parquet(f"{scratch}/out/table=survey").count() == 1
    write(f"{scratch}/in", "b.csv", ["2020,x,1"], header=["county_name", "year", "value"])
    with pytest.raises(ValueError, match="different headers"):
        csvload.load_csv(spark, f"{scratch}/in")
