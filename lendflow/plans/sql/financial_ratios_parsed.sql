-- Financial ratios with every amount and ratio text parsed to a finite double.
SELECT
  cust_num,
  CASE
    WHEN regexp_replace(replace(replace(monthly_income, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') IN ('', 'nan', 'NaN', 'NULL', 'null', 'n/a', 'N/A', 'NA', 'None') THEN NULL
    WHEN regexp_full_match(regexp_replace(replace(replace(monthly_income, '$', ''), ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         AND isfinite(TRY_CAST(regexp_replace(replace(replace(monthly_income, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN CAST(regexp_replace(replace(replace(monthly_income, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE)
  END AS monthly_income,
  CASE
    WHEN regexp_replace(replace(replace(existing_monthly_debt, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') IN ('', 'nan', 'NaN', 'NULL', 'null', 'n/a', 'N/A', 'NA', 'None') THEN NULL
    WHEN regexp_full_match(regexp_replace(replace(replace(existing_monthly_debt, '$', ''), ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         AND isfinite(TRY_CAST(regexp_replace(replace(replace(existing_monthly_debt, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN CAST(regexp_replace(replace(replace(existing_monthly_debt, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE)
  END AS existing_monthly_debt,
  CASE
    WHEN regexp_replace(replace(replace(monthly_payment, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') IN ('', 'nan', 'NaN', 'NULL', 'null', 'n/a', 'N/A', 'NA', 'None') THEN NULL
    WHEN regexp_full_match(regexp_replace(replace(replace(monthly_payment, '$', ''), ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         AND isfinite(TRY_CAST(regexp_replace(replace(replace(monthly_payment, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN CAST(regexp_replace(replace(replace(monthly_payment, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE)
  END AS monthly_payment,
  CASE
    WHEN regexp_replace(replace(replace(debt_to_income_ratio, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') IN ('', 'nan', 'NaN', 'NULL', 'null', 'n/a', 'N/A', 'NA', 'None') THEN NULL
    WHEN regexp_full_match(regexp_replace(replace(replace(debt_to_income_ratio, '$', ''), ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         AND isfinite(TRY_CAST(regexp_replace(replace(replace(debt_to_income_ratio, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN CAST(regexp_replace(replace(replace(debt_to_income_ratio, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE)
  END AS debt_to_income_ratio,
  CASE
    WHEN regexp_replace(replace(replace(debt_service_ratio, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') IN ('', 'nan', 'NaN', 'NULL', 'null', 'n/a', 'N/A', 'NA', 'None') THEN NULL
    WHEN regexp_full_match(regexp_replace(replace(replace(debt_service_ratio, '$', ''), ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         AND isfinite(TRY_CAST(regexp_replace(replace(replace(debt_service_ratio, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN CAST(regexp_replace(replace(replace(debt_service_ratio, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE)
  END AS debt_service_ratio,
  CASE
    WHEN regexp_replace(replace(replace(payment_to_income_ratio, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') IN ('', 'nan', 'NaN', 'NULL', 'null', 'n/a', 'N/A', 'NA', 'None') THEN NULL
    WHEN regexp_full_match(regexp_replace(replace(replace(payment_to_income_ratio, '$', ''), ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         AND isfinite(TRY_CAST(regexp_replace(replace(replace(payment_to_income_ratio, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN CAST(regexp_replace(replace(replace(payment_to_income_ratio, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE)
  END AS payment_to_income_ratio,
  CASE
    WHEN regexp_replace(replace(replace(credit_utilization, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') IN ('', 'nan', 'NaN', 'NULL', 'null', 'n/a', 'N/A', 'NA', 'None') THEN NULL
    WHEN regexp_full_match(regexp_replace(replace(replace(credit_utilization, '$', ''), ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         AND isfinite(TRY_CAST(regexp_replace(replace(replace(credit_utilization, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN CAST(regexp_replace(replace(replace(credit_utilization, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE)
  END AS credit_utilization,
  CASE
    WHEN regexp_replace(replace(replace(revolving_balance, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') IN ('', 'nan', 'NaN', 'NULL', 'null', 'n/a', 'N/A', 'NA', 'None') THEN NULL
    WHEN regexp_full_match(regexp_replace(replace(replace(revolving_balance, '$', ''), ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         AND isfinite(TRY_CAST(regexp_replace(replace(replace(revolving_balance, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN CAST(regexp_replace(replace(replace(revolving_balance, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE)
  END AS revolving_balance,
  CASE
    WHEN regexp_replace(replace(replace(credit_usage_amount, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') IN ('', 'nan', 'NaN', 'NULL', 'null', 'n/a', 'N/A', 'NA', 'None') THEN NULL
    WHEN regexp_full_match(regexp_replace(replace(replace(credit_usage_amount, '$', ''), ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         AND isfinite(TRY_CAST(regexp_replace(replace(replace(credit_usage_amount, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN CAST(regexp_replace(replace(replace(credit_usage_amount, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE)
  END AS credit_usage_amount,
  CASE
    WHEN regexp_replace(replace(replace(available_credit, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') IN ('', 'nan', 'NaN', 'NULL', 'null', 'n/a', 'N/A', 'NA', 'None') THEN NULL
    WHEN regexp_full_match(regexp_replace(replace(replace(available_credit, '$', ''), ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         AND isfinite(TRY_CAST(regexp_replace(replace(replace(available_credit, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN CAST(regexp_replace(replace(replace(available_credit, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE)
  END AS available_credit,
  CASE
    WHEN regexp_replace(replace(replace(total_monthly_debt_payment, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') IN ('', 'nan', 'NaN', 'NULL', 'null', 'n/a', 'N/A', 'NA', 'None') THEN NULL
    WHEN regexp_full_match(regexp_replace(replace(replace(total_monthly_debt_payment, '$', ''), ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         AND isfinite(TRY_CAST(regexp_replace(replace(replace(total_monthly_debt_payment, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN CAST(regexp_replace(replace(replace(total_monthly_debt_payment, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE)
  END AS total_monthly_debt_payment,
  CASE
    WHEN regexp_replace(replace(replace(annual_debt_payment, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') IN ('', 'nan', 'NaN', 'NULL', 'null', 'n/a', 'N/A', 'NA', 'None') THEN NULL
    WHEN regexp_full_match(regexp_replace(replace(replace(annual_debt_payment, '$', ''), ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         AND isfinite(TRY_CAST(regexp_replace(replace(replace(annual_debt_payment, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN CAST(regexp_replace(replace(replace(annual_debt_payment, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE)
  END AS annual_debt_payment,
  CASE
    WHEN regexp_replace(replace(replace(loan_to_annual_income, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') IN ('', 'nan', 'NaN', 'NULL', 'null', 'n/a', 'N/A', 'NA', 'None') THEN NULL
    WHEN regexp_full_match(regexp_replace(replace(replace(loan_to_annual_income, '$', ''), ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         AND isfinite(TRY_CAST(regexp_replace(replace(replace(loan_to_annual_income, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN CAST(regexp_replace(replace(replace(loan_to_annual_income, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE)
  END AS loan_to_annual_income,
  CASE
    WHEN regexp_replace(replace(replace(total_debt_amount, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') IN ('', 'nan', 'NaN', 'NULL', 'null', 'n/a', 'N/A', 'NA', 'None') THEN NULL
    WHEN regexp_full_match(regexp_replace(replace(replace(total_debt_amount, '$', ''), ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         AND isfinite(TRY_CAST(regexp_replace(replace(replace(total_debt_amount, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN CAST(regexp_replace(replace(replace(total_debt_amount, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE)
  END AS total_debt_amount,
  CASE
    WHEN regexp_replace(replace(replace(monthly_free_cash_flow, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') IN ('', 'nan', 'NaN', 'NULL', 'null', 'n/a', 'N/A', 'NA', 'None') THEN NULL
    WHEN regexp_full_match(regexp_replace(replace(replace(monthly_free_cash_flow, '$', ''), ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         AND isfinite(TRY_CAST(regexp_replace(replace(replace(monthly_free_cash_flow, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN CAST(regexp_replace(replace(replace(monthly_free_cash_flow, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE)
  END AS monthly_free_cash_flow,
  received_at
FROM financial_ratios
