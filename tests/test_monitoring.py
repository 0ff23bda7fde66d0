"""Profile periods, application bursts, feature drift and the backtest on small hand-made rows."""

import math
from datetime import datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lendflow import jobs

START = datetime(2026, 1, 1, tzinfo=timezone.utc)


def brute_drift(baseline, current, is_text):
    """bins, missing rows and index from the definition, value by value."""
    gone = lambda v: v is None or (isinstance(v, float) and math.isnan(v))
    present = sorted(v for v in baseline if not gone(v)) if not is_text else []
    cuts = {next(v for v in present if 10 * sum(x <= v for x in present) >= k * len(present)) for k in range(1, 10)} if present else set()
    place = lambda v: None if gone(v) else v if is_text else sum(c < v for c in cuts)
    old, new = [place(v) for v in baseline], [place(v) for v in current]
    bins = set(old) | set(new)
    share = lambda rows, b: (rows.count(b) + 0.5) / (len(rows) + 0.5 * len(bins))
    psi = sum((share(new, b) - share(old, b)) * math.log(share(new, b) / share(old, b)) for b in bins)
    return len(bins), old.count(None), new.count(None), psi


def test_current_profiles_are_the_staged_tables(spark, data_root):
    folder = f"{data_root}/sf0.001"
    periods = jobs.customer_profile_history(spark, folder)
    current = periods.where(F.col("valid_to").isNull()).drop("valid_from", "valid_to")
    staged = jobs.merge_customer(spark, folder)
    for table in (jobs.merge_financial_profile, jobs.merge_loan, jobs.merge_credit_profile, jobs.merge_geography):
        staged = staged.join(table(spark, folder), "customer_id", "left")
    staged = staged.select(*current.columns)
    assert current.exceptAll(staged).isEmpty() and staged.exceptAll(current).isEmpty()
