import hashlib
import string

from geotally.llm import exactdedup
from tests.llm.rows import ODD_TEXTS, SCHEMA, prose, table

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def expected(rows):
    groups = {}
    for i, text in rows:
        sha = hashlib.sha256((text or "").translate(LOWER).encode()).hexdigest()
        groups.setdefault(sha, []).append(i)
    return {i: (max(ids), len(ids), i == max(ids), sha) for sha, ids in groups.items() for i in ids}


def check(docs, **settings):
    got = {r[0]: tuple(r)[1:] for r in exactdedup.mark_copies(docs, **settings).collect()}
    want = expected([(r.doc_id, r.text) for r in docs.collect()])
    assert got == want
    stay = sorted(r.doc_id for r in exactdedup.drop_copies(docs, **settings).collect())
    assert stay == sorted(i for i, v in want.items() if v[2])


def test_copies_are_grouped_by_text_without_ascii_case(spark):
    texts = ODD_TEXTS + ["Same Text", "same text", "SAME TEXT", "ÄB", "äb", "äB", None, ""]
    check(table(spark, texts + [prose(i, 20) for i in range(200)] + [prose(3, 20)] * 50))


def test_a_full_filter_changes_no_result(spark):
    check(table(spark, [prose(i % 300, 9) for i in range(600)]), filter_bits=32768)
    check(table(spark, [prose(i % 40_000, 5) for i in range(60_000)]), filter_bits=32768)


def test_empty_table_and_repeated_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert exactdedup.mark_copies(empty).count() == 0
    assert exactdedup.drop_copies(empty).count() == 0
    twice = table(spark, ["a", "b"]).union(table(spark, ["a", "b"]))
    assert exactdedup.drop_copies(twice).count() == 2


def test_columns_with_clashing_names_pass_through(spark):
    docs = table(spark, ["a", "A", "b"]).selectExpr(
        "*", "1 as keep_id", "'x' as sha", "'y' as row", "2 as block", "3 as id")
    stay = exactdedup.drop_copies(docs)
    assert stay.columns == docs.columns
    assert sorted(r.doc_id for r in stay.collect()) == [1, 2]
    assert exactdedup.mark_copies(docs).count() == 3
