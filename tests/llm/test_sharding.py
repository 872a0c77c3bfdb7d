import zlib
from collections import Counter, defaultdict

from geotally.llm import sharding
from tests.llm.rows import ODD_TEXTS, SCHEMA, table


def test_sizes_checksums_and_gapless_slots(spark):
    docs = table(spark, ODD_TEXTS + ["x"] * 3000)
    got = sharding.assign_shards(docs, (1.0,) * 5).collect()
    texts = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    slots = defaultdict(list)
    for r in got:
        assert (r.size, r.text_crc32) == (len(texts[r.doc_id]) + 8, zlib.crc32(texts[r.doc_id]))
        assert r.grown_shard in (r.shard, 5)
        slots[r.shard].append(r.slot)
    assert len(got) == len(texts) and set(slots) == set(range(5))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_growth_is_the_same_as_sharding_anew_and_weights_count(spark):
    docs = table(spark, ["x"] * 6000)
    small = {r.doc_id: r for r in sharding.assign_shards(docs, (1.0, 1.0, 4.0)).collect()}
    grown = sharding.assign_shards(docs, (1.0, 1.0, 4.0, 1.0)).collect()
    assert all(small[r.doc_id].grown_shard == r.shard for r in grown)
    sizes = Counter(r.shard for r in small.values())
    assert abs(sizes[2] - 4000) < 200 and abs(sizes[0] - 1000) < 200


def test_empty_table_null_ids_and_one_shard(spark):
    assert sharding.assign_shards(spark.createDataFrame([], SCHEMA), (1.0,)).count() == 0
    rows = spark.createDataFrame([(None, "a"), (None, "a"), (3, None)], "doc_id long, text string")
    got = sharding.assign_shards(rows.selectExpr("*", "1 as shard", "2 as bucket"), (1.0,))
    assert sorted(r.slot for r in got.collect()) == [0, 1, 2]


def test_shards_are_stored_in_folders(spark, scratch):
    docs = table(spark, ["x"] * 100)
    sharding.write_shards(docs, f"{scratch}/shards", (1.0, 1.0))
    back = spark.read.parquet(f"{scratch}/shards")
    assert back.count() == 100 and back.select("shard").distinct().count() == 2
