"""Daily loads that stop and go on, layers stored by several sessions, and rows that differ only in broken values."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from lendflow import jobs
from lendflow.plans import daily
from lendflow.plans.feeds import FEEDS, GEOGRAPHY, RAW_COLUMNS, read_feed
from lendflow.plans.profiling import column_profile
from lendflow.plans.staging import duplicate_keys, rejected_rows
from lendflow.plans.warehouse import Warehouse
from lendflow.session import new_run_dir
from lendflow.sources.storage import stored_once


def same(one, other):
    other = other.select(*one.columns)
    return one.exceptAll(other).isEmpty() and other.exceptAll(one).isEmpty()


def test_stopped_load_is_taken_up_by_the_next_day_without_old_rows(spark, data_root, monkeypatch):
    folder = f"{data_root}/sf0.001"
    root, later = new_run_dir(spark, "stopped_load"), new_run_dir(spark, "later_rows")
    days = sorted(r.day for r in read_feed(spark, folder, "application_metadata").select(
        F.date_format("received_at", "yyyy-MM-dd").alias("day")).distinct().collect())
    first, second, last = days[len(days) // 3], days[len(days) // 2], "2100-01-01"
    daily.daily_load(spark, folder, root, first)
    # Later runs find the first day's raw rows gone.
    for f in FEEDS:
        read_feed(spark, folder, f.name).where(F.to_date("received_at") > F.lit(first)).write.parquet(f"{later}/{f.name}.parquet")

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(daily, "rebuilt", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            daily.daily_load(spark, later, root, second)
    rows = daily.daily_load(spark, later, root, last).first().mart_rows
    mart = jobs.feature_mart(spark, folder)
    assert rows == mart.count() and same(mart, daily.current_mart(spark, root).read())


def test_sessions_that_store_one_layer_at_once_both_succeed(spark):
    path = new_run_dir(spark, "layer")

    def slow():
        # Another session finishes the same layer while this one is building it.
        assert stored_once(spark, path, lambda: spark.range(3)).count() == 3
        return spark.range(3)

    assert stored_once(spark, path, slow).count() == 3
    assert stored_once(spark, path, lambda: 1 / 0).count() == 3


def test_changed_feed_is_seen_and_broken_values_keep_rows_apart(spark, data_root):
    folder, day = new_run_dir(spark, "feeds"), datetime(2026, 3, 1)
    for f in FEEDS:
        read_feed(spark, f"{data_root}/sf0.001", f.name).limit(0).write.parquet(f"{folder}/{f.name}.parquet")
    assert duplicate_keys(Warehouse.open(spark, folder)).isEmpty()
    row = lambda **values: tuple((dict.fromkeys(RAW_COLUMNS["geographic_data"]) | {"id": 1, "received_at": day} | values).values())
    rows = [row(housing_price_index="n/k"), row(housing_price_index="none yet"), row(housing_price_index="none yet")]
    schema = read_feed(spark, folder, "geographic_data").schema
    spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{folder}/geographic_data.parquet")
    wh = Warehouse.open(spark, folder)
    found = duplicate_keys(wh).first()
    assert (found.table_name, found.copies, found.versions) == (GEOGRAPHY.stage_table, 3, 2)
    assert rejected_rows(wh, GEOGRAPHY.stage_table).first().rejected_rows == 2


def test_profile_lists_columns_of_empty_tables(spark):
    rows = column_profile({"t": spark.createDataFrame([], "a string, b int"), "u": spark.createDataFrame([(" ",), (None,)], "a string")})
    assert {tuple(r) for r in rows.collect()} == {("t", "a", 0, 0, 0, 0, None), ("t", "b", 0, 0, None, 0, None), ("u", "a", 2, 1, 1, 1, 1)}
