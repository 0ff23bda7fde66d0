"""Table copies, announced deliveries and financial figures on small hand-made rows."""

from datetime import datetime, timedelta, timezone
from decimal import Decimal

from lendflow.plans.admission import judge_deliveries
from lendflow.plans.comparison import differing_ranges
from lendflow.plans.consistency import contradicting_financials

START = datetime(2026, 1, 1, tzinfo=timezone.utc)


def test_one_changed_value_names_its_range(spark):
    schema = "id bigint, part bigint, amount double, text string, other string"
    rows = [(i, j, float("nan") if i == 7 else i / 7, None if i % 3 else "x", "y") for i in range(-150, 950) for j in (1, 2)]
    rows += [(250, 1, 1.0, "a", "b")] * 3 + [(None, 1, 2.0, None, "a")]
    table = lambda changed: spark.createDataFrame(changed, schema).repartition(5)
    compare = lambda changed: sorted(tuple(x) for x in differing_ranges(table(rows), table(changed), ("id", "part")).collect())

    assert compare(rows[::-1]) == []
    edit = lambda at, **new: rows[:at] + [tuple(new.get(c, v) for c, v in zip(("id", "part", "amount", "text", "other"), rows[at]))] + rows[at + 1 :]
    at = next(i for i, x in enumerate(rows) if x[:2] == (431, 2))
    assert compare(edit(at, amount=0.5)) == [(400, 200, 200, 1)]
    # A value that moves to the next column leaves the same values in the row.
    assert compare(edit(at, text="y", other=None)) == [(400, 200, 200, 1)]
    assert compare(edit(at, id=-150)) == [(-200, 100, 101, 1), (400, 200, 199, 1)]
    # One copy of a repeated row becomes another row of the same key.
    assert compare(rows[:-2] + [(250, 1, 1.0, "a", "c"), rows[-1]]) == [(200, 203, 203, 1)]


def test_missing_keys_and_empty_copies(spark):
    schema = "id bigint, text string"
    table = spark.createDataFrame([(None, "a"), (1, None), (1, None), (2, "")], schema)
    got = {tuple(x) for x in differing_ranges(table, table.where("false"), ("id",)).collect()}
    assert got == {(None, 1, 0, 1), (0, 3, 0, 2)}
    assert differing_ranges(table, spark.createDataFrame([(None, "a"), (1, None), (1, None), (2, None)], schema), ("id",)).count() == 1


def test_deliveries_are_judged_by_their_announcements(spark):
    day = [START + timedelta(days=i) for i in range(5)]
    sent = spark.createDataFrame([(1, day[0])] * 2 + [(1, day[1]), (2, day[2]), (3, day[4])], "cust_id bigint, received_at timestamp")
    promised = spark.createDataFrame(
        [("demographics", day[0], 2), ("demographics", day[1], 2), ("demographics", day[3], 4), ("demographics", day[4], 1),
         ("demographics", day[4], 0), ("loan_details", day[0], 1)], "table_name string, received_at timestamp, announced_rows bigint")
    got = {(x.table_name, x.received_at.astimezone(timezone.utc)): tuple(x)[2:] for x in judge_deliveries({"demographics": sent}, promised).collect()}
    assert got == {("demographics", day[0]): (2, 2, "accepted"), ("demographics", day[1]): (2, 1, "wrong_count"),
                   ("demographics", day[2]): (None, 1, "unannounced"), ("demographics", day[3]): (4, 0, "not_received"),
                   ("demographics", day[4]): (1, 1, "wrong_count"), ("loan_details", day[0]): (1, 0, "not_received")}


def test_financial_figures_are_judged_without_rounding(spark):
    names = ["monthly_income_amt", "existing_monthly_debt_amt", "loan_monthly_payment_amt", "debt_to_income_ratio", "debt_service_ratio",
             "payment_to_income_ratio", "credit_utilization_ratio", "revolving_balance_amt", "available_credit_amt",
             "total_monthly_debt_payment_amt", "annual_debt_payment_amt", "monthly_free_cash_flow_amt"]
    good = dict(zip(names, map(Decimal, "3000 1000 500 0.3333 0.5 0.1667 0.25 100 300 1500 18000 1500".split())))
    cases = [good, good | {"debt_to_income_ratio": Decimal("0.3344")}, good | {"annual_debt_payment_amt": Decimal("18000.10")},
             good | {"annual_debt_payment_amt": Decimal("18000.11")}, good | {"available_credit_amt": Decimal(-100)},
             good | {"monthly_income_amt": None, "debt_service_ratio": Decimal(9)}]
    schema = "customer_id bigint, " + ", ".join(f"{n} decimal({'10,4' if n.endswith('ratio') else '12,2'})" for n in names)
    got = contradicting_financials(spark.createDataFrame([(i, *x.values()) for i, x in enumerate(cases)], schema)).collect()
    assert {(x.customer_id, x.measure, x.delivered, round(x.recomputed, 4)) for x in got} == {
        (1, "debt_to_income_ratio", 0.3344, 0.3333), (3, "annual_debt_payment_amt", 18000.11, 18000.0)}
