"""Deal documents into shards that all have the corpus' mixture of sources.

Within each source, rows are shuffled by a seeded hash and ranked. Their rank
as a fraction of the source's size spreads every source evenly over the same
line from 0 to 1. Sorted along that line, the sources interleave in proportion,
so equal cuts give shards that hold the mixture, and so does any run of rows
inside a shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolake.sources.sinks import clustered

#: Rows that are ranked together in one window. More rows of a source are ranked in several windows.
RANKED = 50_000


def _place(seed: int, columns: list[Column]) -> Column:
    """A pseudo-random number from 0 up to 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(2.0**53)


def _ranked(rows: DataFrame, within: list[str], piece: str, order: list[str], rank: str) -> DataFrame:
    """``rows`` with their ``rank`` from 0 by ``piece``, then ``order``, among rows equal in ``within``.

    ``piece`` grows with ``order`` and cuts long rankings, so that no task
    ranks all rows: each piece is ranked alone, after the rows of those before it.
    """
    before = Window.partitionBy(*within).orderBy(piece).rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(*within, piece).agg(F.count("*").alias("members"))
              .select(*[F.col(x).alias(f"{x}_of") for x in [*within, piece]],
                      F.coalesce(F.sum("members").over(before), F.lit(0)).alias("start")))
    inside = F.row_number().over(Window.partitionBy(*within, piece).orderBy(*order)) - 1
    same = [F.col(x).eqNullSafe(F.col(f"{x}_of")) for x in [*within, piece]]
    return rows.withColumn("inside", inside).join(starts, same).select(
        *rows.columns, (F.col("start") + F.col("inside")).alias(rank))


def interleaved_shards(rows: DataFrame, shards: int, source: str = "source", seed: int = 0) -> DataFrame:
    """``rows`` with ``shard`` (0 up to ``shards``) and ``slot``, the row's place in its shard from 0.

    Shards differ by one row at most, and each holds its share of every
    ``source``, give or take two rows. Rows without a source are one source. The
    order depends on ``seed`` and the rows' values alone, so a lost task gives
    the same shards again; rows that repeat others in full are dealt like
    any others. Input columns named ``shard`` or ``slot`` are replaced. An
    empty table gives an empty result. ``rows`` are read several times and
    moved twice: for large texts, deal their keys and join the texts to them.
    """
    rows = rows.drop("shard", "slot")
    names = [f"given_{at}" for at in range(len(rows.columns))]
    given = rows.toDF(*names)
    hashed = [F.col(x.name) for x in given.schema.fields if not isinstance(x.dataType, (T.MapType, T.VariantType))]
    given = given.select(*names, F.col(names[[x.lower() for x in rows.columns].index(source.lower())]).alias("stratum"),
                         _place(seed, hashed).alias("random"), F.xxhash64(*hashed).alias("tie"))

    sizes = given.groupBy(F.col("stratum").alias("stratum_of")).agg(F.count("*").alias("size"))
    sized = given.join(sizes, F.col("stratum").eqNullSafe(F.col("stratum_of"))).drop("stratum_of")
    sized = sized.withColumn("piece", F.floor(F.col("random") * F.ceil(F.col("size") / RANKED)))
    ranked = _ranked(sized, ["stratum"], "piece", ["random", "tie"], "rank")

    total = max(rows.count(), 1)
    shift = _place(seed, [F.col("stratum")])
    spread = ranked.drop("piece").withColumn("fraction", (F.col("rank") + shift) / F.col("size"))
    spread = spread.withColumn("piece", F.floor(F.col("fraction") * (total // RANKED + 1)))
    dealt = _ranked(spread, [], "piece", ["fraction", "random", "tie"], "position")
    dealt = dealt.withColumn("shard", F.expr(f"cast(position * {shards} div {total} as int)"))
    first = F.expr(f"(shard * {total}L + {shards - 1}) div {shards}")
    return dealt.withColumn("slot", F.col("position") - first).select(
        *[F.col(x).alias(name) for x, name in zip(names, rows.columns, strict=True)], "shard", "slot")


def write_shards(dealt: DataFrame, path: str) -> None:
    """Store dealt rows at ``path``, a folder for each shard, sorted by slot inside its files."""
    clustered(dealt, ("shard",), "slot").write.partitionBy("shard").parquet(path)
