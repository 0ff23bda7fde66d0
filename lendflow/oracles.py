"""Reference SQL (DuckDB dialect) for queries whose results SQL can state.

Each statement reads the raw feed tables registered as views under their
names.  The SQL texts live beside the code they check, in ``*.sql`` files
named for what they compute.  Those about staging tables and the mart follow
one shared text that replays the deliveries.
"""

from __future__ import annotations

from importlib import resources

# Query name -> SQL file (relative to the lendflow package).
_FILES = {
    "clean_credit_history": "plans/sql/credit_history_rounded.sql",
    "clean_demographics": "plans/sql/demographics_cleaned.sql",
    "clean_loan_details": "plans/sql/loan_details_cleaned.sql",
    "category_match_audit": "plans/sql/category_match_audit.sql",
    "clean_financial_ratios": "plans/sql/financial_ratios_parsed.sql",
    "check_not_null_keys": "plans/sql/null_staging_keys.sql",
    "check_id_alignment": "plans/sql/customer_feed_presence.sql",
    "delivery_lateness_report": "plans/sql/application_delivery_lateness.sql",
    "application_velocity": "plans/sql/application_velocity.sql",
    "column_quality_profile": "plans/sql/raw_column_profile.sql",
    "read_xlsx_workbooks": "sources/sql/loan_details_read_back.sql",
}

_REPLAY = "plans/sql/replayed_deliveries.sql"
# Query name -> SQL file that continues the replay.
_AFTER_REPLAY = {
    "merge_customer": "plans/sql/staged_customer.sql",
    "merge_application": "plans/sql/staged_application.sql",
    "merge_financial_profile": "plans/sql/staged_financial_profile.sql",
    "merge_loan": "plans/sql/staged_loan.sql",
    "merge_credit_profile": "plans/sql/staged_credit_profile.sql",
    "merge_geography": "plans/sql/staged_geography.sql",
    "quarantine_report": "plans/sql/rejected_raw_rows.sql",
    "check_primary_keys": "plans/sql/repeated_delivery_keys.sql",
    "check_foreign_keys": "plans/sql/orphan_customer_keys.sql",
    "staging_change_log": "plans/sql/staging_changes_per_delivery.sql",
    "reconcile_row_counts": "plans/sql/feed_row_reconciliation.sql",
    "feature_mart": "plans/sql/loan_default_features.sql",
    "customer_profile_history": "plans/sql/customer_profile_periods.sql",
    "point_in_time_features": "plans/sql/features_on_arrival.sql",
    "customer_application_summary": "plans/sql/customer_default_summary.sql",
    "default_rate_by_segment": "plans/sql/segment_default_rates.sql",
    "univariate_feature_auc": "plans/sql/single_feature_auc.sql",
    "ordered_target_encoding": "plans/sql/default_rates_of_earlier_applications.sql",
    "dataset_summary": "plans/sql/training_table_summary.sql",
    "financial_consistency_check": "plans/sql/contradicting_financials.sql",
}


def replayed(rest: str) -> str:
    """SQL that replays all deliveries and goes on with ``rest``, which may read ``<staging table>_final``."""
    return (resources.files("lendflow") / _REPLAY).read_text() + rest


def _load() -> dict[str, str]:
    root = resources.files("lendflow")
    return {name: (root / rel).read_text() for name, rel in _FILES.items()} | {
        name: replayed((root / rel).read_text()) for name, rel in _AFTER_REPLAY.items()}


ORACLE_SQL = _load()
