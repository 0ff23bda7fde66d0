"""Financial figures that contradict their own components."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RATIO_TOLERANCE, AMOUNT_TOLERANCE = Decimal("0.001"), Decimal("0.10")


def contradicting_financials(profile: DataFrame) -> DataFrame:
    """Per customer and measure: the delivered value and the one its components give, where they differ.

    ``profile`` is the staged financial profile.  Ratios may differ by 0.001 and amounts by 0.10.  Both are judged in decimals: a ratio
    is multiplied out, so that nothing is rounded before the comparison.  Measures with a missing
    component or a zero divisor are passed over.
    """
    income, debt, payment = F.col("monthly_income_amt"), F.col("existing_monthly_debt_amt"), F.col("loan_monthly_payment_amt")
    paid, revolving = F.col("total_monthly_debt_payment_amt"), F.col("revolving_balance_amt")
    ratios = {
        "debt_to_income_ratio": (debt, income),
        "debt_service_ratio": (paid, income),
        "payment_to_income_ratio": (payment, income),
        "credit_utilization_ratio": (revolving, revolving + F.col("available_credit_amt")),
    }
    amounts = {
        "total_monthly_debt_payment_amt": debt + payment,
        "annual_debt_payment_amt": paid * 12,
        "monthly_free_cash_flow_amt": income - paid,
    }

    def measure(name: str, recomputed: Column, differs: Column) -> Column:
        return F.struct(F.lit(name).alias("measure"), F.col(name).cast("double").alias("delivered"),
                        recomputed.alias("recomputed"), differs.alias("differs"))

    measures = [
        measure(name, F.try_divide(part.cast("double"), whole.cast("double")),
                (whole != 0) & (F.abs(F.col(name) * whole - part) > F.abs(whole) * F.lit(RATIO_TOLERANCE)))
        for name, (part, whole) in ratios.items()
    ] + [measure(name, value.cast("double"), F.abs(F.col(name) - value) > F.lit(AMOUNT_TOLERANCE)) for name, value in amounts.items()]
    return profile.select("customer_id", F.explode(F.array(*measures)).alias("m")).where("m.differs").select(
        "customer_id", "m.measure", "m.delivered", "m.recomputed")
