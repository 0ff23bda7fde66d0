"""Delivery-ordered upsert rules on small hand-built deliveries."""

import datetime as dt

from pyspark.sql import functions as F

from lendflow.operators.upsert import annotate_deliveries, delivery_changes, final_state, first_accepted, row_identity, upsert

T1, T2, T3 = (dt.datetime(2026, 1, d) for d in (1, 2, 3))
SCHEMA = "k long, v string, received_at timestamp, invalid string"


def _state(spark, rows, parent=None):
    staged = spark.createDataFrame(rows, SCHEMA)
    ann = annotate_deliveries(staged, ["k"], ["v"], row_col=None, parent=parent, parent_key="k")
    return ann, {r.k: r.v for r in final_state(ann, ["k"], ["v"]).collect()}


def test_replace_insert_and_null_overwrite(spark):
    _, state = _state(spark, [(1, "a", T1, None), (2, "b", T1, None), (2, "B", T2, None), (3, "c", T1, None),
                              (3, None, T3, None), (4, "d", T2, None)])
    assert state == {1: "a", 2: "B", 3: None, 4: "d"}


def test_repeats_count_once_and_conflicts_keep_state(spark):
    ann, state = _state(spark, [(1, "a", T1, None), (1, "x", T2, None), (1, "y", T2, None),
                                (2, "b", T1, None), (2, "b", T1, None), (5, "x", T2, None), (5, "x", T2, None)])
    assert state == {1: "a", 2: "b", 5: "x"}
    reasons = {(r.k, r.v): r.reason for r in ann.collect()}
    assert reasons[(1, "x")] == "conflict" and reasons[(1, "y")] == "conflict"
    assert {r.k: r.copies for r in ann.where("k = 2").collect()} == {2: 2}


def test_invalid_rows_are_skipped(spark):
    ann, state = _state(spark, [(None, "a", T1, "null_key"), (1, "a", T1, None), (1, "bad", T2, "type")])
    assert state == {1: "a"}
    assert sorted(r.reason for r in ann.where(F.col("reason").isNotNull()).collect()) == ["null_key", "type"]


def test_orphans_need_the_parent_by_delivery_time(spark):
    parent = spark.createDataFrame([(1, T2)], "k long, since timestamp")
    ann, state = _state(spark, [(1, "early", T1, None), (1, "ok", T3, None), (9, "never", T3, None)], parent)
    assert state == {1: "ok"}
    assert {r.v: r.reason for r in ann.collect()} == {"early": "orphan", "ok": None, "never": "orphan"}


def test_change_counts_and_first_seen(spark):
    ann, _ = _state(spark, [(1, "a", T1, None), (1, "b", T2, None), (2, "x", T2, None), (2, "y", T2, None),
                            (3, "c", T3, None)])
    changes = {r.received_at: (r.rows_received, r.inserted, r.updated, r.rejected)
               for r in delivery_changes(ann, ["k"], ["v"]).collect()}
    assert changes == {T1: (1, 1, 0, 0), T2: (3, 0, 1, 2), T3: (1, 1, 0, 0)}
    assert {r.k: r.since for r in first_accepted(ann, "k").collect()} == {1: T1, 3: T3}


def test_classic_upsert_is_idempotent(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id long, v string")
    source = spark.createDataFrame([(2, "B"), (4, "d")], "id long, v string")
    once = upsert(target, source, ["id"])
    twice = upsert(once, source, ["id"])
    assert sorted(once.collect()) == sorted(twice.collect()) == [(1, "a"), (2, "B"), (3, "c"), (4, "d")]


def test_source_rows_with_equal_staged_values_stay_apart(spark):
    source = spark.createDataFrame([(1, "a", None, T1), (1, None, "a", T1), (1, None, "a", T1)], "k long, x string, y string, received_at timestamp")
    staged = source.select("k", F.lit("v").alias("v"), "received_at", F.lit("type").alias("invalid"), row_identity(["k", "x", "y"]).alias("__row"))
    assert sorted(r.copies for r in annotate_deliveries(staged, ["k"], ["v"]).collect()) == [1, 2]


def test_rows_are_shuffled_once_to_be_judged(spark, capsys):
    """Repeats and conflicts are found where a key's rows already lie; the other exchange is that of rows without a key."""
    staged = spark.createDataFrame([(1, "a", T1, None), (2, "b", T1, None)], SCHEMA)
    capsys.readouterr()
    annotate_deliveries(staged, ["k"], ["v"], row_col=None).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2
