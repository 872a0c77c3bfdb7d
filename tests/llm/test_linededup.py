from collections import defaultdict

from geotally.llm import linededup
from tests.llm.rows import ODD_TEXTS, SCHEMA, prose, table


def expected(rows, min_sites):
    sites = defaultdict(set)
    for r in rows:
        for line in (r.text or "").split("\n"):
            sites[line.strip()].add(r.source)
    bad = {line for line, s in sites.items() if line and len(s) >= min_sites}
    return {r.doc_id: r.text and "\n".join(x for x in r.text.split("\n") if x.strip() not in bad)
            for r in rows}


def test_lines_of_many_sites_leave_every_document(spark):
    texts = [*ODD_TEXTS, "all rights reserved", "\n\n"]
    texts += [f"{prose(i, 4)}\n{'all rights reserved ' * (i % 2)}\n{prose(i % 9, 3)}\n" for i in range(90)]
    docs = table(spark, texts).selectExpr("*", "1 as id", "'x' as line", "'y' as site")
    for least in (2, 5, 7):
        got = linededup.drop_boilerplate(docs, min_sites=least).collect()
        assert {r.doc_id: r.text for r in got} == expected(docs.collect(), least)
        assert len(got) == len(texts)


def test_any_white_space_around_lines_is_ignored(spark):
    """One line with different ends and indents, and blank lines of CRLF texts."""
    ends = ["{}", "{}\r", "\t{}", "\u00a0{} ", " \t{}\t\r"]
    rows = [(i, f"own {i}\r\n\r\n{end.format('all rights reserved')}\nend {i}", "en", f"s{i}", 9)
            for i, end in enumerate(ends)]
    got = linededup.drop_boilerplate(spark.createDataFrame(rows, SCHEMA), min_sites=5).collect()
    assert {r.doc_id: r.text for r in got} == {i: f"own {i}\r\n\r\nend {i}" for i in range(5)}


def test_near_estimates_are_counted_exactly(spark):
    """Lines on 99 and 100 of many sites, which a sketch cannot tell apart."""
    rows = [(i, f"line{k}", "en", f"s{i % (99 + k % 2)}", 5) for k in range(20) for i in range(100)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert linededup.spread_lines(docs, min_sites=100).count() == 10


def test_empty_table_null_sites_and_repeated_rows(spark):
    assert linededup.drop_boilerplate(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(1, "a\nb", "en", None, 3), (1, "a\nb", "en", None, 3), (2, "a", "en", "s", 1)]
    got = linededup.drop_boilerplate(spark.createDataFrame(rows, SCHEMA), min_sites=2).collect()
    assert sorted(tuple(r) for r in got) == [(1, "b", 1), (1, "b", 1), (2, "", 1)]
