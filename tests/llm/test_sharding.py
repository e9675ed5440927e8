"""Shards hold equal row counts and the mixture of sources."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from aerolake.llm import sharding
from aerolake.llm.sharding import interleaved_shards, write_shards


def dealt(rows, shards, **options):
    shards_of = defaultdict(list)
    for row in interleaved_shards(rows, shards, **options).collect():
        shards_of[row.shard].append(row)
    return shards_of


def test_shards_are_even_gapless_and_hold_the_mixture(spark, monkeypatch):
    monkeypatch.setattr(sharding, "RANKED", 70)
    rows = spark.range(2003).select("id", F.expr("if(id % 3 = 0, 'hot', if(id % 5 = 0, null, concat('s', id % 40)))").alias("source"))
    found = dealt(rows, 7)
    assert sorted(x.id for own in found.values() for x in own) == list(range(2003))
    assert {len(own) for own in found.values()} == {286, 287}
    totals = Counter(x.source for own in found.values() for x in own)
    for own in found.values():
        assert sorted(x.slot for x in own) == list(range(len(own)))
        counts = Counter(x.source for x in own)
        assert all(abs(counts[source] - n / 7) <= 2 for source, n in totals.items())
        first_half = Counter(x.source for x in own if x.slot < len(own) // 2)
        assert abs(first_half["hot"] - totals["hot"] / 14) <= 2


def test_seed_decides_the_order_and_input_order_does_not(spark):
    rows = spark.range(300).select("id", F.lit("a").alias("source"))
    order = lambda table, seed: [x.id for _, own in sorted(dealt(table, 3, seed=seed).items()) for x in sorted(own, key=lambda x: x.slot)]
    assert order(rows, 1) == order(rows.orderBy(F.desc("id")).repartition(5), 1)
    assert order(rows, 1) != order(rows, 2)
    assert order(rows, 1) != sorted(order(rows, 1))


def test_odd_rows_and_clashing_names(spark):
    values = [(None, None, "x", 3)] * 5 + [(7, "a", "", 4)] * 4 + [(7, "a", None, 5), (8, "b", "y" * 100_000, 6)]
    rows = spark.createDataFrame(values, "doc_id long, source string, rank string, slot int").withColumn("size", F.create_map("rank", "slot"))
    found = interleaved_shards(rows.where("rank is not null"), 4)
    assert found.columns == ["doc_id", "source", "rank", "size", "shard", "slot"]
    assert Counter(x.shard for x in found.collect()) == {0: 3, 1: 2, 2: 3, 3: 2}
    assert interleaved_shards(rows.limit(0), 4).count() == 0
    assert dealt(rows.where("doc_id = 8"), 4)[0][0].slot == 0


def test_written_shards_read_back_in_order(spark, tmp_path):
    rows = interleaved_shards(spark.range(50).select("id", F.lit("a").alias("source")), 2)
    write_shards(rows, str(tmp_path / "shards"))
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert {(x.id, x.shard, x.slot) for x in back.collect()} == {(x.id, x.shard, x.slot) for x in rows.collect()}
    assert [x.slot for x in spark.read.parquet(str(tmp_path / "shards/shard=1")).collect()] == list(range(25))
