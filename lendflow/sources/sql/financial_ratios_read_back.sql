-- Financial ratios as read back from delivered JSON Lines or converted CSV files: unchanged.
SELECT
  cust_num,
  monthly_income,
  existing_monthly_debt,
  monthly_payment,
  debt_to_income_ratio,
  debt_service_ratio,
  payment_to_income_ratio,
  credit_utilization,
  revolving_balance,
  credit_usage_amount,
  available_credit,
  total_monthly_debt_payment,
  annual_debt_payment,
  loan_to_annual_income,
  total_debt_amount,
  monthly_free_cash_flow,
  received_at
FROM financial_ratios
