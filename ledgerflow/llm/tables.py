"""Small DataFrame helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Most rows of the table of key slots that is broadcast to split a table by key; a row holds 64 slots.
SLOT_ROWS = 1 << 19


def free_name(frame: DataFrame, wish: str) -> str:
    """``wish``, with underscores added until no column of ``frame`` has that name."""
    taken = {c.lower() for c in frame.columns}
    while wish.lower() in taken:
        wish += "_"
    return wish


def let(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once per row however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def touched(frame: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split ``frame`` into rows whose ``key`` may be in ``keys`` and rows whose key is not.

    Only hash slots of the keys are broadcast, as bits of at most SLOT_ROWS
    whole numbers, so rows with long texts that a later join cannot touch need
    no shuffle.  Up to some ten million keys, few other rows share their slots.
    Rows with a NULL key are on the second side.
    """
    def place(column):
        slot = F.pmod(F.xxhash64(column), F.lit(SLOT_ROWS * 64))
        return F.shiftright(slot, 6), (slot % 64).cast("int")

    row, bit = place(F.col(key))
    bits = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
    slots = F.broadcast(keys.where(F.col(key).isNotNull()).groupBy(row.alias("_row")).agg(bits.alias("_bits")))
    row, bit = place(frame[key])
    held = (F.when(frame[key].isNotNull(), row) == slots["_row"]) & (F.getbit(slots["_bits"], bit) == 1)
    return frame.join(slots, held, "left_semi"), frame.join(slots, held, "left_anti")


def numbered(frame: DataFrame, group: str, order: list[str], into: str, slices: int = 4096) -> DataFrame:
    """Number the rows of each group from 0 without gaps, however large the group.

    Rows are dealt to hash slices of ``order``; a slice's first number is the
    number of rows in earlier slices, so no task sorts a whole group.
    """
    part, first = free_name(frame, "_part"), free_name(frame, "_first")
    dealt = frame.withColumn(part, F.pmod(F.xxhash64(*order), F.lit(slices)).cast("int"))
    earlier = Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    firsts = (dealt.groupBy(group, part).count()
              .select(group, part, F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias(first)))
    within = Window.partitionBy(group, part).orderBy(*order)
    ranked = dealt.withColumn(into, F.row_number().over(within).cast("long") - 1)
    return (ranked.join(firsts, [group, part])
            .withColumn(into, F.col(into) + F.col(first)).drop(part, first))


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")
