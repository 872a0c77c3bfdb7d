import os
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from geotally.llm import sentencepieces as sp
from tests.llm.rows import ODD_TEXTS, SCHEMA, prose, table


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_trie_finds_what_a_dictionary_finds():
    words = {w.encode(): i for i, w in enumerate({"a", "ab", "abc", "b", "bc", "é", "ß", "zz", *(
        prose(i, 1) for i in range(300))})}
    trie = sp.DoubleArrayTrie(words)
    for text in [b"abcd", "éß".encode(), b"w123w1", b"x", *words]:
        for at in range(len(text)):
            want = {(e, words[text[at:e]]) for e in range(at + 1, len(text) + 1) if text[at:e] in words}
            assert set(trie.matches(text, at)) == want


def test_best_sum_of_scores(path):
    """The Viterbi result scores as high as the best of all segmentations."""
    model = sp.load_model(path)
    known = {model.text[i]: s for i, s in model.score.items()}

    def best(data):
        return max((known[data[:n]] + (best(data[n:]) if data[n:] else 0)
                    for n in range(1, len(data) + 1) if data[:n] in known), default=-1e9)

    words = [w.encode() for w in (" together", " unlikely", "tokens", "  spaced", " Wörter", "a")]
    ids, ends = model.best_pieces(np.frombuffer(b"".join(words), np.uint8), np.cumsum([len(w) for w in words]))
    for word, found in zip(words, np.split(ids, ends), strict=False):
        assert b"".join(model.text[i] for i in found) == word
        assert sum(model.score[i] for i in found) == pytest.approx(best(word))


def test_texts_come_back_exactly(spark, path):
    docs = table(spark, [*ODD_TEXTS, "▁", " ▁▁ a", "a   b    ", "\n\n x", "\U0001f9ff́"])
    got = sp.encoded(docs.selectExpr("*", "1 as id", "2 as piece_ids"), path).collect()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    assert len(got) == len(texts) and all(r.exact for r in got)
    model = sp.load_model(path)
    back = model.decode(np.array([i for r in got for i in r.piece_ids]), np.cumsum([len(r.piece_ids) for r in got]))
    assert back.to_pylist() == [texts[r.doc_id] for r in got]
    assert [r.n_pieces for r in got if not texts[r.doc_id]] == [0, 0]
    assert sp.encoded(spark.createDataFrame([], SCHEMA), path).count() == 0


def test_words_searched_in_parts_and_texts_alone_give_the_same_ids(path, monkeypatch):
    model = sp.PieceModel(path)
    texts = [t or "" for t in ODD_TEXTS[:-1]] + [prose(i, 60) for i in range(30)] + ["東京都" * 200]
    whole, ends = model.encode(pa.array(texts))
    monkeypatch.setattr(sp, "SEARCHED", 10)
    assert np.array_equal(model.encode(pa.array(texts))[0], whole)
    for text, ids in zip(texts, np.split(whole, ends), strict=False):
        assert np.array_equal(model.encode(pa.array([text]))[0], ids)


def test_memory_does_not_grow_with_the_number_of_batches(path):
    """Batches of ever new words leave nothing behind."""
    model = sp.PieceModel(path)
    batch = lambda n: pa.array([" ".join(f"x{n}y{i}" for i in range(20_000))])
    model.encode(batch(0))
    tracemalloc.start()
    model.encode(batch(1))
    before = tracemalloc.get_traced_memory()[0]
    for n in range(2, 12):
        model.encode(batch(n))
    grown = tracemalloc.get_traced_memory()[0] - before
    tracemalloc.stop()
    assert grown < 100_000
