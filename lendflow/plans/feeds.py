"""The six raw loan feeds and the staging tables they feed.

Each feed spec names its raw table, its own spelling of the customer key,
the staging table it loads and, per staging column, the source expression
and the declared type that the staging load enforces.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.functions import cleaning as C

_WHOLE = r"^\s*[+-]?[0-9]+\s*$"
_DECIMAL = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


@dataclass(frozen=True)
class StagedColumn:
    """One staging column: its name, Spark type, source and type rule.

    ``rule`` is one of ``u8`` (smallint holding 0..255), ``smallint``,
    ``int``, ``decimal``, ``text`` (with ``limit`` characters),
    ``decimal_text`` and ``int_text`` (numbers spelled as text), or
    ``plain`` (no check).
    """

    name: str
    type: str
    source: str | None = None
    rule: str = "plain"
    limit: int | None = None
    transform: str | None = None

    def source_col(self) -> Column:
        src = F.col(self.source or self.name)
        if self.transform == "lower_trim":
            return C.lower_trim(src)
        if self.transform == "trim":
            return C.trim_spaces(src)
        if self.transform == "separators":
            return C.separators_to_spaces(src)
        if self.transform == "flag":
            return C.binary_flag(src)
        if self.transform == "loan_bucket":
            return C.keyword_bucket(src, LOAN_KEYWORDS)
        return src

    def break_reason(self) -> Column:
        """The reason a non-NULL source value breaks the declared type, else NULL."""
        v = self.source_col()
        if self.rule == "u8":
            return F.when(v.isNotNull() & ((v < 0) | (v > 255)), F.lit("range"))
        if self.rule == "smallint":
            return F.when(v.isNotNull() & ((v < -32768) | (v > 32767)), F.lit("range"))
        if self.rule == "int":
            return F.when(v.isNotNull() & ((v < -(2**31)) | (v > 2**31 - 1)), F.lit("range"))
        if self.rule == "decimal":
            return F.when(v.isNotNull() & v.try_cast(self.type).isNull(), F.lit("precision"))
        if self.rule == "text":
            return F.when(F.length(v) > self.limit, F.lit("length"))
        if self.rule == "decimal_text":
            return F.when(v.isNotNull() & ~v.rlike(_DECIMAL), F.lit("not_number")).when(
                v.isNotNull() & F.trim(v).try_cast(self.type).isNull(), F.lit("precision")
            )
        if self.rule == "int_text":
            return F.when(v.isNotNull() & ~v.rlike(_WHOLE), F.lit("not_number")).when(
                v.isNotNull() & F.regexp_replace(v, r"^\s+|\s+$", "").try_cast("int").isNull(), F.lit("range")
            )
        return F.lit(None).cast("string")

    def staged_value(self) -> Column:
        """The value as stored in staging; NULL wherever the value breaks its type."""
        v = self.source_col()
        if self.rule in ("decimal_text", "int_text"):
            v = F.regexp_replace(v, r"^\s+|\s+$", "")
        return v.try_cast(self.type).alias(self.name)


# Keywords that bucket a loan type in staging, in priority order.
LOAN_KEYWORDS = ("personal", "mortgage", "auto")


@dataclass(frozen=True)
class Feed:
    """A raw feed and the staging table it loads."""

    name: str
    stage_table: str
    landing_table: str
    raw_key: str
    columns: tuple[StagedColumn, ...]
    keys: tuple[str, ...] = ("customer_id",)
    cleaned: bool = True
    parent: str | None = "customer"
    raw_keys: tuple[str, ...] = field(default=())

    @property
    def value_columns(self) -> list[str]:
        return [c.name for c in self.columns if c.name not in self.keys]

    @property
    def staged_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def raw_key_columns(self) -> tuple[str, ...]:
        return self.raw_keys or (self.raw_key,)


def _amount(name, source=None):
    return StagedColumn(name, "decimal(18,2)", source, "decimal")


def _ratio(name, source=None):
    return StagedColumn(name, "decimal(10,4)", source, "decimal")


CUSTOMER = Feed(
    "demographics", "customer", "demographics_clean", "cust_id",
    (
        StagedColumn("customer_id", "bigint", "cust_id"),
        StagedColumn("age", "smallint", "age", "u8"),
        _amount("annual_income_amt", "annual_income"),
        StagedColumn("employment_length_yrs", "decimal(5,2)", "employment_length", "decimal"),
        StagedColumn("employment_type", "string", "employment_type", "text", 30, "separators"),
        StagedColumn("education_level", "string", "education", "text", 30),
        StagedColumn("marital_status", "string", "marital_status", "text", 20, "lower_trim"),
        StagedColumn("dependents_count", "smallint", "num_dependents", "u8"),
    ),
    parent=None,
)

APPLICATION = Feed(
    "application_metadata", "application", "application_metadata_clean", "customer_ref",
    (
        StagedColumn("customer_id", "bigint", "customer_ref"),
        StagedColumn("application_id", "bigint", "application_id"),
        StagedColumn("application_hour", "smallint", "application_hour", "u8"),
        StagedColumn("application_dow", "smallint", "application_day_of_week", "u8"),
        StagedColumn("account_open_year", "smallint", "account_open_year", "smallint"),
        StagedColumn("preferred_contact_method", "string", "preferred_contact", "text", 50, "lower_trim"),
        StagedColumn("referral_code", "string", "referral_code", "text", 50, "trim"),
        StagedColumn("account_status_code", "string", "account_status_code", "text", 20),
        StagedColumn("random_noise_1", "double", "random_noise_1"),
        StagedColumn("login_sessions_count", "smallint", "num_login_sessions", "u8"),
        StagedColumn("customer_service_calls_count", "smallint", "num_customer_service_calls", "u8"),
        StagedColumn("has_mobile_app_flag", "boolean", "has_mobile_app", transform="flag"),
        StagedColumn("paperless_billing_flag", "boolean", "paperless_billing", transform="flag"),
        StagedColumn("default_flag", "boolean", "default", transform="flag"),
    ),
    keys=("customer_id", "application_id"),
    cleaned=False,
    raw_keys=("customer_ref", "application_id"),
)

FINANCIAL_PROFILE = Feed(
    "financial_ratios", "financial_profile", "financial_ratios_clean", "cust_num",
    (
        StagedColumn("customer_id", "bigint", "cust_num"),
        _amount("monthly_income_amt", "monthly_income"),
        _amount("existing_monthly_debt_amt", "existing_monthly_debt"),
        _amount("loan_monthly_payment_amt", "monthly_payment"),
        _ratio("debt_to_income_ratio"),
        _ratio("debt_service_ratio"),
        _ratio("payment_to_income_ratio"),
        _ratio("credit_utilization_ratio", "credit_utilization"),
        _amount("revolving_balance_amt", "revolving_balance"),
        _amount("credit_usage_amt", "credit_usage_amount"),
        _amount("available_credit_amt", "available_credit"),
        _amount("total_monthly_debt_payment_amt", "total_monthly_debt_payment"),
        _amount("annual_debt_payment_amt", "annual_debt_payment"),
        _ratio("loan_to_annual_income_ratio", "loan_to_annual_income"),
        _amount("total_debt_amt", "total_debt_amount"),
        _amount("monthly_free_cash_flow_amt", "monthly_free_cash_flow"),
    ),
)

LOAN = Feed(
    "loan_details", "loan", "loan_details_clean", "customer_id",
    (
        StagedColumn("customer_id", "bigint", "customer_id"),
        StagedColumn("loan_type", "string", "loan_type", "text", 30, "loan_bucket"),
        _amount("loan_amount_amt", "loan_amount"),
        StagedColumn("loan_term_months", "int", "loan_term", "int"),
        StagedColumn("interest_rate_pct", "decimal(6,3)", "interest_rate", "decimal"),
        StagedColumn("loan_purpose", "string", "loan_purpose", "text", 100),
        StagedColumn("loan_to_value_ratio", "decimal(10,4)", "loan_to_value_ratio", "decimal"),
        StagedColumn("origination_channel", "string", "origination_channel", "text", 30, "lower_trim"),
        StagedColumn("loan_officer_id", "int", "loan_officer_id", "int"),
        StagedColumn("marketing_campaign_code", "string", "marketing_campaign", "text", 50),
    ),
)

CREDIT_PROFILE = Feed(
    "credit_history", "credit_profile", "credit_history_clean", "customer_number",
    (
        StagedColumn("customer_id", "bigint", "customer_number"),
        StagedColumn("credit_score", "int", "credit_score", "int"),
        StagedColumn("num_credit_accounts", "int", "num_credit_accounts", "int"),
        StagedColumn("oldest_credit_line_age_yrs", "decimal(6,2)", "oldest_credit_line_age", "decimal"),
        StagedColumn("oldest_account_age_months", "decimal(6,2)", "oldest_account_age_months", "decimal"),
        _amount("total_credit_limit_amt", "total_credit_limit"),
        StagedColumn("num_delinquencies_2yrs", "decimal(6,2)", "num_delinquencies_2yrs", "decimal"),
        StagedColumn("num_inquiries_6mo", "int", "num_inquiries_6mo", "int"),
        StagedColumn("recent_inquiry_count", "int", "recent_inquiry_count", "int"),
        StagedColumn("num_public_records", "int", "num_public_records", "int"),
        StagedColumn("num_collections", "int", "num_collections", "int"),
        StagedColumn("account_diversity_index", "decimal(6,3)", "account_diversity_index", "decimal"),
    ),
)

GEOGRAPHY = Feed(
    "geographic_data", "geography", "geographic_data_clean", "id",
    (
        StagedColumn("customer_id", "bigint", "id"),
        StagedColumn("state", "string", "state", "text", 10),
        StagedColumn("regional_unemployment_rate", "decimal(5,2)", "regional_unemployment_rate", "decimal_text"),
        StagedColumn("regional_median_income_amt", "decimal(18,2)", "regional_median_income", "decimal_text"),
        StagedColumn("regional_median_rent_amt", "decimal(18,2)", "regional_median_rent", "decimal_text"),
        StagedColumn("housing_price_index", "decimal(8,2)", "housing_price_index", "decimal_text"),
        StagedColumn("cost_of_living_index", "decimal(8,2)", "cost_of_living_index", "decimal_text"),
        StagedColumn("previous_zip_code", "int", "previous_zip_code", "int_text"),
    ),
    cleaned=False,
)

# Staging load order: customers first so that child rows can be checked.
FEEDS: tuple[Feed, ...] = (CUSTOMER, APPLICATION, FINANCIAL_PROFILE, LOAN, CREDIT_PROFILE, GEOGRAPHY)
FEEDS_BY_NAME = {f.name: f for f in FEEDS}
FEEDS_BY_TABLE = {f.stage_table: f for f in FEEDS}

# Raw feed columns in delivery order (the first is the feed's customer key).
RAW_COLUMNS = {
    "demographics": ["cust_id", "age", "annual_income", "employment_length", "employment_type", "education",
                     "marital_status", "num_dependents", "received_at"],
    "application_metadata": ["customer_ref", "application_id", "application_hour", "application_day_of_week",
                             "account_open_year", "preferred_contact", "referral_code", "account_status_code",
                             "random_noise_1", "num_login_sessions", "num_customer_service_calls",
                             "has_mobile_app", "paperless_billing", "default", "submitted_at", "received_at"],
    "financial_ratios": ["cust_num", "monthly_income", "existing_monthly_debt", "monthly_payment",
                         "debt_to_income_ratio", "debt_service_ratio", "payment_to_income_ratio",
                         "credit_utilization", "revolving_balance", "credit_usage_amount", "available_credit",
                         "total_monthly_debt_payment", "annual_debt_payment", "loan_to_annual_income",
                         "total_debt_amount", "monthly_free_cash_flow", "received_at"],
    "loan_details": ["customer_id", "loan_type", "loan_amount", "loan_term", "interest_rate", "loan_purpose",
                     "loan_to_value_ratio", "origination_channel", "loan_officer_id", "marketing_campaign",
                     "received_at"],
    "credit_history": ["customer_number", "credit_score", "num_credit_accounts", "oldest_credit_line_age",
                       "oldest_account_age_months", "total_credit_limit", "num_delinquencies_2yrs",
                       "num_inquiries_6mo", "recent_inquiry_count", "num_public_records", "num_collections",
                       "account_diversity_index", "received_at"],
    "geographic_data": ["id", "state", "regional_unemployment_rate", "regional_median_income",
                        "regional_median_rent", "housing_price_index", "cost_of_living_index",
                        "previous_zip_code", "received_at"],
}


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw feed table (``<data_dir>/<name>.parquet``) with its columns in feed order."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet").select(*RAW_COLUMNS[name])


def stage(feed: Feed, cleaned: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Project a cleaned feed onto its staging columns.

    Adds ``received_at`` and ``invalid``: ``null_key`` when a key is NULL,
    ``type`` when any value breaks its declared type, else NULL.  Values that
    break their type are NULL (the row is rejected anyway); ``broken`` holds
    them as text, so that rows which differ only there stay different.
    """
    breaks = [c.break_reason() for c in feed.columns]
    null_key = None
    for k in feed.keys:
        src = next(c for c in feed.columns if c.name == k).source_col()
        null_key = src.isNull() if null_key is None else (null_key | src.isNull())
    invalid = F.when(null_key, F.lit("null_key")).when(F.coalesce(*breaks).isNotNull(), F.lit("type"))
    return cleaned.select(
        *keep,
        *[c.staged_value() for c in feed.columns],
        F.col("received_at"),
        invalid.alias("invalid"),
        F.when(F.coalesce(*breaks).isNotNull(), F.concat_ws("\n", *[
            F.when(b.isNotNull(), F.concat(F.lit(f"{c.name}="), c.source_col().cast("string")))
            for c, b in zip(feed.columns, breaks) if c.rule != "plain"])).alias("broken"),
    )


def type_breaks(feed: Feed, cleaned: DataFrame) -> DataFrame:
    """One row per (column, reason) break of a cleaned feed's staging projection."""
    labels = F.concat_ws(",", *[F.concat(F.lit(f"{c.name}:"), c.break_reason()) for c in feed.columns])
    return (
        cleaned.select(F.explode(F.split(labels, ",")).alias("b")).where(F.col("b") != "")
        .select(F.split("b", ":")[0].alias("column_name"), F.split("b", ":")[1].alias("reason"))
    )
