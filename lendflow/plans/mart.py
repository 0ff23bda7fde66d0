"""The feature mart: one labelled row per loan application.

Applications join their customer (every staged application has one, since
child rows for unknown customers are rejected) and, by left joins, the four
other per-customer tables, so no application is lost or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendflow.operators.upsert import final_state
from lendflow.plans.feeds import APPLICATION, CREDIT_PROFILE, CUSTOMER, FEEDS, FINANCIAL_PROFILE, GEOGRAPHY, LOAN
from lendflow.session import new_run_dir

LABEL = "target_default_flag"
ID_COLUMNS = ("customer_id", "application_id")
# Per-customer tables joined onto applications, in mart column order.
CUSTOMER_TABLES = (CUSTOMER, FINANCIAL_PROFILE, LOAN, CREDIT_PROFILE, GEOGRAPHY)


def mart_columns() -> list[str]:
    cols = list(ID_COLUMNS) + [c for c in APPLICATION.value_columns if c != "default_flag"]
    for feed in CUSTOMER_TABLES:
        cols += feed.value_columns
    return cols + [LABEL]


def customer_rows(states: dict[str, DataFrame]) -> DataFrame:
    """One row per customer with the columns of all five per-customer tables."""
    wide = states[CUSTOMER.stage_table]
    for feed in CUSTOMER_TABLES[1:]:
        wide = wide.join(states[feed.stage_table], "customer_id", "left")
    return wide


def build_mart(states: dict[str, DataFrame]) -> DataFrame:
    """Join the six staging states (by staging table name) into the mart.

    The five per-customer tables are joined among themselves first: they all
    have one row per customer, so no key is hot, and stored layers of them
    share one layout, which spares these joins all shuffles.  Only then do applications, where one placeholder customer
    may hold a large share of rows, meet the combined customer row.  That row
    is stored first: adaptive execution splits a hot key only in a join whose
    two sides are both shuffled for it.
    """
    wide = customer_rows(states)
    stored = f"{new_run_dir(wide.sparkSession, 'customer_rows')}/rows"
    wide.write.option("compression", "zstd").parquet(stored)
    wide = wide.sparkSession.read.parquet(stored)
    apps = states[APPLICATION.stage_table].withColumn(LABEL, F.col("default_flag").cast("int"))
    return apps.join(wide, "customer_id", "inner").select(*mart_columns())


def rebuilt(touched: DataFrame, verdicts: dict[str, DataFrame]) -> DataFrame:
    """The mart rows of the ``touched`` customers, from the judged staging rows."""
    states = {f.stage_table: final_state(verdicts[f.stage_table].join(touched, "customer_id", "left_semi"),
                                         f.keys, f.value_columns) for f in FEEDS}
    return build_mart(states)
