-- Ratios and totals of the staged financial profile that their own components contradict.
, ratios AS (
  SELECT customer_id, 'debt_to_income_ratio' AS measure, debt_to_income_ratio AS delivered, existing_monthly_debt_amt AS part, monthly_income_amt AS whole FROM financial_profile_final
  UNION ALL SELECT customer_id, 'debt_service_ratio', debt_service_ratio, total_monthly_debt_payment_amt, monthly_income_amt FROM financial_profile_final
  UNION ALL SELECT customer_id, 'payment_to_income_ratio', payment_to_income_ratio, loan_monthly_payment_amt, monthly_income_amt FROM financial_profile_final
  UNION ALL SELECT customer_id, 'credit_utilization_ratio', credit_utilization_ratio, revolving_balance_amt, revolving_balance_amt + available_credit_amt FROM financial_profile_final
), amounts AS (
  SELECT customer_id, 'total_monthly_debt_payment_amt' AS measure, total_monthly_debt_payment_amt AS delivered, existing_monthly_debt_amt + loan_monthly_payment_amt AS recomputed FROM financial_profile_final
  UNION ALL SELECT customer_id, 'annual_debt_payment_amt', annual_debt_payment_amt, total_monthly_debt_payment_amt * 12 FROM financial_profile_final
  UNION ALL SELECT customer_id, 'monthly_free_cash_flow_amt', monthly_free_cash_flow_amt, monthly_income_amt - total_monthly_debt_payment_amt FROM financial_profile_final
)
SELECT customer_id, measure, delivered::DOUBLE AS delivered, part::DOUBLE / whole::DOUBLE AS recomputed FROM ratios
WHERE whole <> 0 AND abs(delivered * whole - part) > 0.001 * abs(whole)
UNION ALL
SELECT customer_id, measure, delivered::DOUBLE, recomputed::DOUBLE FROM amounts WHERE abs(delivered - recomputed) > 0.10
