import os

import corpus_pipeline
from geotally.sources.tables import read_table


def test_each_stage_keeps_the_columns_and_the_last_encodes(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    first = docs = read_table(spark, folder, "documents")
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), f"test_{name}")
        sizes.append(docs.count())
        assert name == "encoding" or docs.columns == first.columns
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] == sizes[-2] > 0.7 * sizes[0]
    assert docs.where("not exact").isEmpty()


def test_no_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = read_table(spark, folder, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
    assert docs.count() == 0


def test_odd_rows_pass_every_stage(spark, data_root):
    """Null and empty texts, repeated rows, null ids, and columns with names used inside the stages."""
    folder = os.path.join(data_root, "sf0.001")
    good = read_table(spark, folder, "documents").where("n_chars > 300").limit(20)
    odd = spark.createDataFrame([(-1, None), (-2, ""), (None, "a b c d e f"), (-3, "word " * 9), (-3, "word " * 9)],
                                "doc_id long, text string")
    docs = good.union(good).unionByName(odd, allowMissingColumns=True).selectExpr(
        "*", "1 as id", "'x' as key", "2 as print", "3 as item", "4 as block", "5 as sha", "6 as component_id")
    before = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), f"test_odd_{name}")
        assert name == "encoding" or docs.columns == before
    rows = docs.collect()
    assert all(r.exact for r in rows) and len({r.doc_id for r in rows}) == len(rows) > 3
