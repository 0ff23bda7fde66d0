"""Cleaning jobs for the four feeds that need it.

* demographics: annual income to whole dollars, employment type to one of
  four categories;
* financial ratios: every amount and ratio text to a finite double;
* loan details: loan amount to whole dollars, loan type to one of four
  categories;
* credit history: floating-point noise removed from the account age.

Each returns the cleaned rows (one per input row, repeats kept, extra input
columns carried through) with ``failed_columns``: the names of the columns
whose non-NULL text did not parse (empty for clean rows).  Rows with failed
columns are the quarantine; they are found after the cleaned rows are
stored, so the parse is never repeated inside a filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendflow.functions import cleaning as C
from lendflow.operators.standardize import EMPLOYMENT_TYPES, LOAN_TYPES, match_audit, standardize

# Amount and ratio columns of the financial feed, in feed order.
FINANCIAL_VALUE_COLUMNS = (
    "monthly_income", "existing_monthly_debt", "monthly_payment", "debt_to_income_ratio", "debt_service_ratio",
    "payment_to_income_ratio", "credit_utilization", "revolving_balance", "credit_usage_amount",
    "available_credit", "total_monthly_debt_payment", "annual_debt_payment", "loan_to_annual_income",
    "total_debt_amount", "monthly_free_cash_flow",
)


def _with_failures(df: DataFrame, failed: dict) -> DataFrame:
    return df.withColumn("failed_columns", C.present_names(failed))


def clean_demographics(df: DataFrame) -> DataFrame:
    out = _with_failures(df, {"annual_income": C.whole_dollars_unparsed("annual_income")})
    out = out.withColumn("annual_income", C.whole_dollars("annual_income"))
    return standardize(out, "employment_type", EMPLOYMENT_TYPES)


def clean_financial_ratios(df: DataFrame) -> DataFrame:
    # Strip and trim each text once; the parse then reads the stripped text.
    texts = df.withColumns({f"__t_{c}": C.decimal_text(c) for c in FINANCIAL_VALUE_COLUMNS})
    values = texts.withColumns({f"__v_{c}": C.parse_decimal_text(F.col(f"__t_{c}")) for c in FINANCIAL_VALUE_COLUMNS})
    failed = {c: ~C.missing_text(F.col(f"__t_{c}")) & F.col(f"__v_{c}").isNull() for c in FINANCIAL_VALUE_COLUMNS}
    out = _with_failures(values, failed).withColumns({c: F.col(f"__v_{c}") for c in FINANCIAL_VALUE_COLUMNS})
    return out.select(*df.columns, "failed_columns")


def clean_loan_details(df: DataFrame) -> DataFrame:
    out = _with_failures(df, {"loan_amount": C.whole_dollars_unparsed("loan_amount")})
    out = out.withColumn("loan_amount", C.whole_dollars("loan_amount"))
    return standardize(out, "loan_type", LOAN_TYPES)


def clean_credit_history(df: DataFrame) -> DataFrame:
    out = df.withColumn("oldest_account_age_months", C.round_tenth_half_even("oldest_account_age_months"))
    return out.withColumn("failed_columns", F.array().cast("array<string>"))


CLEANERS = {
    "demographics": clean_demographics,
    "financial_ratios": clean_financial_ratios,
    "loan_details": clean_loan_details,
    "credit_history": clean_credit_history,
}


def category_audit(demographics: DataFrame, loan_details: DataFrame) -> DataFrame:
    """Every distinct raw employment type and loan type with its match and result."""
    return match_audit(demographics, "employment_type", EMPLOYMENT_TYPES, "employment_type").unionByName(
        match_audit(loan_details, "loan_type", LOAN_TYPES, "loan_type")
    )
