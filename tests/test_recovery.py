"""Stopped merges and empty deliveries."""

import pytest
from pyspark.sql import functions as F

from slotpack.plans import batch
from slotpack.sources import catalog
from slotpack.sources.files import RAW_TRIP_SCHEMA, table_path


def _add(spark, name, month, value, batch_id):
    def build():
        new = spark.createDataFrame([(value, month)], "v int, m int")
        return spark.table(name).where(F.col("m") == month).select("v", "m").union(new)
    return catalog.replace_partitions(spark, name, build, "m", batch_id)


@pytest.mark.parametrize("stop_at", ["_overwrite", "_touch"])
def test_a_stopped_merge_is_completed_before_the_next(spark, monkeypatch, stop_at):
    name = f"merged{stop_at}"
    catalog.publish(spark.createDataFrame([(1, 1), (1, 2)], "v int, m int"), name, partition_by=["m"])

    def stopped(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(catalog, stop_at, stopped)
        with pytest.raises(KeyboardInterrupt):
            _add(spark, name, 1, 2, "a")
    assert _add(spark, name, 1, 3, "b")
    assert not _add(spark, name, 1, 2, "a")
    assert sorted(tuple(r) for r in spark.table(name).select("m", "v").collect()) == [(1, 1), (1, 2), (1, 3), (2, 1)]


def test_writing_jobs_accept_a_table_without_rows(spark, tmp_path):
    folder = str(tmp_path)
    spark.createDataFrame([], RAW_TRIP_SCHEMA).write.parquet(table_path(folder, "taxi_trips"))
    for job in (batch.ingest_trips_by_year, batch.daily_vendor_fact, batch.compact_vendor_fact, batch.full_refresh):
        assert job(spark, folder).where("false").count() == 0
    assert {r["size_bytes"] for r in batch.table_footprint(spark, folder).collect()} == {0}
