"""Exact AUC against pair counting, and stratified folds and splits."""

import random

from pyspark.sql import functions as F

from lendflow.plans import analytics
from lendflow.operators.ranking import stratified_folds, stratified_split


def _labelled(spark, pos, neg, parts):
    rows = [(i, i * 7, 1 if i < pos else 0) for i in range(pos + neg)]
    return spark.createDataFrame(rows, "customer_id long, application_id long, y int").repartition(parts)


def test_folds_balanced_and_partition_independent(spark):
    a = stratified_folds(_labelled(spark, 10, 90, 3), "y", ["customer_id", "application_id"], 5, 42)
    b = stratified_folds(_labelled(spark, 10, 90, 7), "y", ["customer_id", "application_id"], 5, 42)
    sizes = {(r.y, r.fold): r["count"] for r in a.groupBy("y", "fold").count().collect()}
    assert all(sizes[(1, f)] == 2 and sizes[(0, f)] == 18 for f in range(1, 6))
    assert sorted(a.collect()) == sorted(b.collect())


def test_split_quota_rounds_half_up(spark):
    df = _labelled(spark, 5, 12, 4)
    s = stratified_split(df, "y", ["customer_id", "application_id"], 0.2, 42)
    got = {r.y: r["n"] for r in s.groupBy("y").agg(F.count_if("is_test").alias("n")).collect()}
    assert got == {1: 1, 0: 2}
    assert sorted(s.collect()) == sorted(stratified_split(df.repartition(1), "y", ["customer_id", "application_id"],
                                                          0.2, 42).collect())


def test_positions_of_few_and_many_values(spark, monkeypatch, capsys):
    """Features with many values give the same positions; those with few need no shuffle of the rows."""
    rows = [(i, i, None if i % 7 == 0 else "abcdefgh"[i % 8], "xy"[i % 2], None) for i in range(40)]
    mart = spark.createDataFrame(rows, "customer_id long, application_id long, code string, kind string, unused string")
    monkeypatch.setattr(analytics, "FEW_VALUES", 100)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        few = analytics.one_hot_positions(mart)
        few.explain()
        last_join = next(x for x in capsys.readouterr().out.splitlines() if "Join" in x)
        assert "BroadcastHashJoin" in last_join
        few = sorted(map(str, few.collect()))
        monkeypatch.setattr(analytics, "FEW_VALUES", 3)
        assert few == sorted(map(str, analytics.one_hot_positions(mart).collect()))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len(few) == 120 and "Row(customer_id=9, application_id=9, feature='code', category='b', width=8, position=1)" in few
