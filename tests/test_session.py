"""Session settings that jobs rely on."""

from __future__ import annotations

from ledgerflow.session import READ_SIZE, READ_SIZE_CONF, SHUFFLE_PARTS, SHUFFLE_SIZE, size_in_bytes
from ledgerflow.sources.raw import RAW_SCHEMAS, read_raw
from ledgerflow.sources.warehouse import Warehouse


def test_sizes_as_spark_writes_them():
    assert [size_in_bytes(s) for s in ("134217728b", "128MB", "16m", "7", "1g")] == [2**27, 2**27, 2**24, 7, 2**30]


def test_raw_tables_are_read_in_small_pieces(spark, tmp_path):
    spark.createDataFrame([(1, "Cards")], RAW_SCHEMAS["product_categories"]).write.parquet(f"{tmp_path}/product_categories.parquet")
    before = spark.conf.get(READ_SIZE_CONF)
    try:
        for given, held in (("128MB", READ_SIZE), ("1m", 2**20)):
            spark.conf.set(READ_SIZE_CONF, given)
            assert read_raw(spark, str(tmp_path), "product_categories").count() == 1
            assert size_in_bytes(spark.conf.get(READ_SIZE_CONF)) == held
    finally:
        spark.conf.set(READ_SIZE_CONF, before)


def test_tasks_that_join_or_group_stay_small_as_tables_grow(spark, tmp_path):
    adaptive = "spark.sql.adaptive."
    parts, size, skewed = (adaptive + name for name in (
        "coalescePartitions.initialPartitionNum", "advisoryPartitionSizeInBytes",
        "skewJoin.skewedPartitionThresholdInBytes"))
    before = {name: spark.conf.get(name, None) for name in (parts, size, skewed)}
    try:
        for given, held in ((("8", "64MB", "256MB"), (SHUFFLE_PARTS, SHUFFLE_SIZE, SHUFFLE_SIZE)),
                            (("2000", "8m", "4m"), (2000, 2**23, 2**22))):
            for name, value in zip(before, given):
                spark.conf.set(name, value)
            Warehouse(spark, str(tmp_path))
            assert (int(spark.conf.get(parts)), *(size_in_bytes(spark.conf.get(c)) for c in (size, skewed))) == held
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
