import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from geotally.llm import tokenfiles
from tests.llm.rows import ODD_TEXTS, SCHEMA, prose, table

SPACINGS = ["a  b", " a ", "a \n b", "\n\na b\n", "x\ty z", "it's  'll ok", "!\x1c! a", "a  b",
            "<|endoftext|> is text", "tail ", "  ", "a.\nB c"]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_any_token_is_found_alone():
    draw = np.random.default_rng(4)
    for ids in (draw.integers(0, 60_000, 5000), np.arange(3), draw.integers(0, 2 ** 32, 700),
                np.full(513, 256)):
        levels = tokenfiles.pack(ids.astype(np.uint32))
        assert np.array_equal(tokenfiles.unpack(levels), ids)
        assert [tokenfiles.token_at(levels, i) for i in range(len(ids))] == ids.tolist()


def test_documents_come_back_as_encoded(spark, scratch, vocabulary, monkeypatch):
    monkeypatch.setattr(tokenfiles, "SEGMENT_TOKENS", 100)
    docs = table(spark, ODD_TEXTS + SPACINGS + [prose(i, 40) for i in range(40)])
    docs = docs.selectExpr("*", "1 as id", "2 as part").union(docs.selectExpr("*", "1", "2").where("doc_id < 3"))
    tokenfiles.write_token_files(docs, scratch + "/t", vocabulary)
    known = Tokenizer.from_file(vocabulary)
    rows = sorted((r.doc_id, known.encode(r.text or "", add_special_tokens=False).ids + [0])
                  for r in docs.collect())
    got = sorted(tokenfiles.read_documents(spark, scratch + "/t").collect(), key=lambda r: r.start)
    start, stream = 0, []
    for (key, ids), row in zip(rows, got, strict=True):
        checksum = zlib.crc32(np.array(ids, "<u4").tobytes())
        assert tuple(row) == (key, start, len(ids), checksum)
        start += len(ids)
        stream += ids
    places = [0, 1, 77, len(stream) // 2, len(stream) - 1, len(stream) + 5]
    found = tokenfiles.read_tokens(
        spark, scratch + "/t", spark.createDataFrame([(p,) for p in places], "position long"))
    assert {r.position: r.token for r in found.collect()} == {p: stream[p] for p in places[:-1]}


def test_empty_table_and_null_ids(spark, scratch, vocabulary):
    tokenfiles.write_token_files(spark.createDataFrame([], SCHEMA), scratch + "/e", vocabulary)
    assert tokenfiles.read_documents(spark, scratch + "/e").count() == 0
    rows = spark.createDataFrame([(4, "a"), (None, None)], "doc_id long, text string")
    tokenfiles.write_token_files(rows, scratch + "/n", vocabulary)
    got = {(r.id, r.start, r.n_tokens) for r in tokenfiles.read_documents(spark, scratch + "/n").collect()}
    assert got == {(None, 0, 1), (4, 1, 2)}


def test_ids_are_those_of_the_library(monkeypatch, vocabulary):
    """Plain and odd texts, and special tokens, which the library finds in texts by default."""
    monkeypatch.setattr(tokenfiles, "JOINED_BYTES", 40)
    encoder, plain = tokenfiles.TextEncoder(vocabulary), Tokenizer.from_file(vocabulary)
    texts = ["see <|endoftext|> here", "ab cd ef", "ab cd gh\n\nij kl", "kl ab\nmn op.", "東京 é", "", "\n", "a\n",
             *SPACINGS, *[prose(i, 30) for i in range(20)]]
    got = encoder.encode(pa.array(texts))
    assert [np.frombuffer(ids, "<u4").tolist() for ids in got] == [
        plain.encode(text, add_special_tokens=False).ids for text in texts]
    assert len(got[0]) == 4 * 4
