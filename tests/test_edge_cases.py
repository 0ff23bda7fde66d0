"""Small hand-worked cases: deliveries cut across micro-batches, features without values, unseen categories, hot keys."""

from datetime import datetime
from lendflow.plans.layers import create_layers, load_landing
from lendflow.session import new_run_dir

DAY = datetime(2026, 3, 1, 6)


def test_created_keys_are_marked_and_empty_tables_are_counted(spark):
    name, root = f"customer_{abs(hash(DAY)) % 10**9}", new_run_dir(spark, "layers")
    frame = spark.createDataFrame([], "customer_id bigint, age smallint")
    create_layers(spark, root, {}, {"customer": frame.schema}, frame.schema)
    assert {x.name: x.description for x in spark.catalog.listColumns("stg.customer")} == {"customer_id": "key 1, not null", "age": None}
    assert [tuple(x) for x in load_landing(spark, root, {name: frame}).collect()] == [(name, 0)]
