import random
import re

import numpy as np
import xxhash

from geotally.llm import simhash
from geotally.llm.components import connected_components
from geotally.llm.grayindex import gray_rank, link_groups
from tests.llm.rows import ODD_TEXTS, SCHEMA, prose, table


def plain_fingerprint(text, n=4):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, max_bits):
    """Smallest id reachable over links, by comparing all pairs."""
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i, p in prints.items():
            best = min(group[j] for j, q in prints.items() if (p ^ q).bit_count() <= max_bits)
            if best < group[i]:
                group[i], changed = best, True
    return group


def test_groups_match_brute_force(spark):
    draw = random.Random(5)
    texts = list(ODD_TEXTS[:-1])
    for i in range(60):
        words = prose(i, draw.choice([3, 40, 400])).split()
        texts.append(" ".join(words))
        for _ in range(draw.choice([0, 0, 1, 5])):
            words[draw.randrange(len(words))] = f"New{draw.randrange(99)}"
            texts.append(" ".join(words))
    docs = table(spark, texts + [texts[9]] * 30)
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id)
           for r in simhash.near_duplicate_groups(docs).collect()}
    prints = {r.doc_id: plain_fingerprint(r.text) for r in docs.collect()}
    groups = plain_groups(prints, 4)
    assert got == {i: (prints[i], groups[i]) for i in prints}
    left = simhash.drop_near_duplicates(docs.selectExpr("*", "1 as component_id"))
    assert sorted(r.doc_id for r in left.collect()) == sorted(set(groups.values()))


def test_long_texts_are_counted_in_blocks(monkeypatch):
    text = prose(8, 3000)
    whole = simhash.text_fingerprint(text, 4)
    monkeypatch.setattr(simhash, "HASH_BLOCK", 100)
    assert simhash.text_fingerprint(text, 4) == whole == plain_fingerprint(text)


def test_index_links_all_pairs_of_a_key(monkeypatch):
    monkeypatch.setattr("geotally.llm.grayindex.FRAME", 500)
    draw = np.random.default_rng(3)
    seeds = draw.integers(0, 2 ** 64, 40, np.uint64)
    prints = np.concatenate([seeds, *[
        seeds ^ (np.uint64(1) << draw.integers(0, 64, 40, np.uint64))
        ^ (np.uint64(1) << draw.integers(0, 64, 40, np.uint64)) for _ in range(30)]])
    keys = draw.integers(0, 3, len(prints))
    order = np.lexsort((gray_rank(prints), keys))
    keys, prints = keys[order], prints[order]
    label = link_groups(keys, prints, 4)
    near = (keys[:, None] == keys) & (np.bitwise_count(prints[:, None] ^ prints) <= 4)
    want = np.arange(len(prints))
    while True:
        reached = np.where(near, want, len(prints)).min(1)
        if np.array_equal(reached, want):
            break
        want = reached
    assert np.array_equal(label, want)


def test_large_segment_groups_are_cut_without_losing_a_link(spark):
    """Clusters of fingerprints that all share their lowest 24 bits."""
    draw = np.random.default_rng(4)
    seeds = draw.integers(0, 2 ** 39, 150) << 24 | 0xABCDEF
    prints = np.unique([seeds, *(seeds ^ (1 << draw.integers(24, 63, 150)) for _ in range(7))])
    nodes = spark.createDataFrame([(i, int(p)) for i, p in enumerate(prints)], "node long, print long")
    cut = simhash._segments(nodes, 2, 100)
    assert cut.groupBy("segment").count().agg({"count": "max"}).first()[0] < len(prints) / 10
    got = {r.vertex: r.component for r in connected_components(
        simhash.fingerprint_links(nodes, 2, group_rows=100)).collect()}
    want = link_groups(np.zeros(len(prints), int), prints.astype(np.uint64)[
        order := np.argsort(gray_rank(prints.astype(np.uint64)))], 2)
    groups = {}
    for place, label in zip(order.tolist(), want.tolist(), strict=True):
        groups.setdefault(label, []).append(place)
    assert {i: min(g) for g in groups.values() for i in g} == {i: got.get(i, i) for i in range(len(prints))}


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(300)]
    star = [(1000, i) for i in range(1001, 1400)]
    got = connected_components(spark.createDataFrame(chain + star, "a long, b long")).collect()
    assert {r.vertex: r.component for r in got} == {
        **{i: 0 for i in range(301)}, **{i: 1000 for i in range(1000, 1400)}}


def test_empty_table_and_null_ids(spark):
    assert simhash.near_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = spark.createDataFrame([(None, "a b"), (5, "a b"), (None, "c")], "doc_id long, text string")
    got = {(r.doc_id, r.component_id) for r in simhash.near_duplicate_groups(rows).collect()}
    assert got == {(None, 5), (5, 5), (None, None)}
