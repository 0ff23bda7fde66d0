-- The cleaned feeds, their verdicts per delivery, the final staging tables and the mart, for the queries that follow.
-- The staging load's rules restated in SQL: identical staged rows count once; NULL keys, broken types
-- and unknown customers are skipped; several different valid rows for a key in one delivery keep its
-- state; otherwise the latest delivery's row is the key's state.
WITH emp_scores AS (
  SELECT k, ['Full Time', 'Part Time', 'Contractor', 'Self Employed'][list_position(sc, list_max(sc))] AS best_category, list_max(sc) AS best_score
  FROM (SELECT k, [CASE WHEN length(k) < length('Full Time') THEN list_max(list_transform(list_transform(range(2 - length(k), length('Full Time') + 1), lambda j: substr('Full Time', greatest(j, 1), least(length('Full Time'), j + length(k) - 1) - greatest(j, 1) + 1)), lambda w: 200.0 * list_reduce(list_transform(range(1, length(w) + 1), lambda i: substr(w, i, 1)), lambda prev, c: list_reduce(range(1, length(k) + 1), lambda acc, j: list_append(acc, CASE WHEN substr(k, j, 1) = c THEN prev[j] + 1 ELSE greatest(prev[j + 1], acc[j]) END), [0]), list_transform(range(0, length(k) + 1), lambda k: 0))[-1] / (length(k) + length(w)))) WHEN length(k) > length('Full Time') THEN list_max(list_transform(list_transform(range(2 - length('Full Time'), length(k) + 1), lambda j: substr(k, greatest(j, 1), least(length(k), j + length('Full Time') - 1) - greatest(j, 1) + 1)), lambda w: 200.0 * list_reduce(list_transform(range(1, length(w) + 1), lambda i: substr(w, i, 1)), lambda prev, c: list_reduce(range(1, length('Full Time') + 1), lambda acc, j: list_append(acc, CASE WHEN substr('Full Time', j, 1) = c THEN prev[j] + 1 ELSE greatest(prev[j + 1], acc[j]) END), [0]), list_transform(range(0, length('Full Time') + 1), lambda k: 0))[-1] / (length('Full Time') + length(w)))) ELSE greatest(list_max(list_transform(list_transform(range(2 - length(k), length('Full Time') + 1), lambda j: substr('Full Time', greatest(j, 1), least(length('Full Time'), j + length(k) - 1) - greatest(j, 1) + 1)), lambda w: 200.0 * list_reduce(list_transform(range(1, length(w) + 1), lambda i: substr(w, i, 1)), lambda prev, c: list_reduce(range(1, length(k) + 1), lambda acc, j: list_append(acc, CASE WHEN substr(k, j, 1) = c THEN prev[j] + 1 ELSE greatest(prev[j + 1], acc[j]) END), [0]), list_transform(range(0, length(k) + 1), lambda k: 0))[-1] / (length(k) + length(w)))), list_max(list_transform(list_transform(range(2 - length('Full Time'), length(k) + 1), lambda j: substr(k, greatest(j, 1), least(length(k), j + length('Full Time') - 1) - greatest(j, 1) + 1)), lambda w: 200.0 * list_reduce(list_transform(range(1, length(w) + 1), lambda i: substr(w, i, 1)), lambda prev, c: list_reduce(range(1, length('Full Time') + 1), lambda acc, j: list_append(acc, CASE WHEN substr('Full Time', j, 1) = c THEN prev[j] + 1 ELSE greatest(prev[j + 1], acc[j]) END), [0]), list_transform(range(0, length('Full Time') + 1), lambda k: 0))[-1] / (length('Full Time') + length(w))))) END, CASE WHEN length(k) < length('Part Time') THEN list_max(list_transform(list_transform(range(2 - length(k), length('Part Time') + 1), lambda j: substr('Part Time', greatest(j, 1), least(length('Part Time'), j + length(k) - 1) - greatest(j, 1) + 1)), lambda w: 200.0 * list_reduce(list_transform(range(1, length(w) + 1), lambda i: substr(w, i, 1)), lambda prev, c: list_reduce(range(1, length(k) + 1), lambda acc, j: list_append(acc, CASE WHEN substr(k, j, 1) = c THEN prev[j] + 1 ELSE greatest(prev[j + 1], acc[j]) END), [0]), list_transform(range(0, length(k) + 1), lambda k: 0))[-1] / (length(k) + length(w)))) WHEN length(k) > length('Part Time') THEN list_max(list_transform(list_transform(range(2 - length('Part Time'), length(k) + 1), lambda j: substr(k, greatest(j, 1), least(length(k), j + length('Part Time') - 1) - greatest(j, 1) + 1)), lambda w: 200.0 * list_reduce(list_transform(range(1, length(w) + 1), lambda i: substr(w, i, 1)), lambda prev, c: list_reduce(range(1, length('Part Time') + 1), lambda acc, j: list_append(acc, CASE WHEN substr('Part Time', j, 1) = c THEN prev[j] + 1 ELSE greatest(prev[j + 1], acc[j]) END), [0]), list_transform(range(0, length('Part Time') + 1), lambda k: 0))[-1] / (length('Part Time') + length(w)))) ELSE greatest(list_max(list_transform(list_transform(range(2 - length(k), length('Part Time') + 1), lambda j: substr('Part Time', greatest(j, 1), least(length('Part Time'), j + length(k) - 1) - greatest(j, 1) + 1)), lambda w: 200.0 * list_reduce(list_transform(range(1, length(w) + 1), lambda i: substr(w, i, 1)), lambda prev, c: list_reduce(range(1, length(k) + 1), lambda acc, j: list_append(acc, CASE WHEN substr(k, j, 1) = c THEN prev[j] + 1 ELSE greatest(prev[j + 1], acc[j]) END), [0]), list_transform(range(0, length(k) + 1), lambda k: 0))[-1] / (length(k) + length(w)))), list_max(list_transform(list_transform(range(2 - length('Part Time'), length(k) + 1), lambda j: substr(k, greatest(j, 1), least(length(k), j + length('Part Time') - 1) - greatest(j, 1) + 1)), lambda w: 200.0 * list_reduce(list_transform(range(1, length(w) + 1), lambda i: substr(w, i, 1)), lambda prev, c: list_reduce(range(1, length('Part Time') + 1), lambda acc, j: list_append(acc, CASE WHEN substr('Part Time', j, 1) = c THEN prev[j] + 1 ELSE greatest(prev[j + 1], acc[j]) END), [0]), list_transform(range(0, length('Part Time') + 1), lambda k: 0))[-1] / (length('Part Time') + length(w))))) END, CASE WHEN length(k) < length('Contractor') THEN list_max(list_transform(list_transform(range(2 - length(k), length('Contractor') + 1), lambda j: substr('Contractor', greatest(j, 1), least(length('Contractor'), j + length(k) - 1) - greatest(j, 1) + 1)), lambda w: 200.0 * list_reduce(list_transform(range(1, length(w) + 1), lambda i: substr(w, i, 1)), lambda prev, c: list_reduce(range(1, length(k) + 1), lambda acc, j: list_append(acc, CASE WHEN substr(k, j, 1) = c THEN prev[j] + 1 ELSE greatest(prev[j + 1], acc[j]) END), [0]), list_transform(range(0, length(k) + 1), lambda k: 0))[-1] / (length(k) + length(w)))) WHEN length(k) > length('Contractor') THEN list_max(list_transform(list_transform(range(2 - length('Contractor'), length(k) + 1), lambda j: substr(k, greatest(j, 1), least(length(k), j + length('Contractor') - 1) - greatest(j, 1) + 1)), lambda w: 200.0 * list_reduce(list_transform(range(1, length(w) + 1), lambda i: substr(w, i, 1)), lambda prev, c: list_reduce(range(1, length('Contractor') + 1), lambda acc, j: list_append(acc, CASE WHEN substr('Contractor', j, 1) = c THEN prev[j] + 1 ELSE greatest(prev[j + 1], acc[j]) END), [0]), list_transform(range(0, length('Contractor') + 1), lambda k: 0))[-1] / (length('Contractor') + length(w)))) ELSE greatest(list_max(list_transform(list_transform(range(2 - length(k), length('Contractor') + 1), lambda j: substr('Contractor', greatest(j, 1), least(length('Contractor'), j + length(k) - 1) - greatest(j, 1) + 1)), lambda w: 200.0 * list_reduce(list_transform(range(1, length(w) + 1), lambda i: substr(w, i, 1)), lambda prev, c: list_reduce(range(1, length(k) + 1), lambda acc, j: list_append(acc, CASE WHEN substr(k, j, 1) = c THEN prev[j] + 1 ELSE greatest(prev[j + 1], acc[j]) END), [0]), list_transform(range(0, length(k) + 1), lambda k: 0))[-1] / (length(k) + length(w)))), list_max(list_transform(list_transform(range(2 - length('Contractor'), length(k) + 1), lambda j: substr(k, greatest(j, 1), least(length(k), j + length('Contractor') - 1) - greatest(j, 1) + 1)), lambda w: 200.0 * list_reduce(list_transform(range(1, length(w) + 1), lambda i: substr(w, i, 1)), lambda prev, c: list_reduce(range(1, length('Contractor') + 1), lambda acc, j: list_append(acc, CASE WHEN substr('Contractor', j, 1) = c THEN prev[j] + 1 ELSE greatest(prev[j + 1], acc[j]) END), [0]), list_transform(range(0, length('Contractor') + 1), lambda k: 0))[-1] / (length('Contractor') + length(w))))) END, CASE WHEN length(k) < length('Self Employed') THEN list_max(list_transform(list_transform(range(2 - length(k), length('Self Employed') + 1), lambda j: substr('Self Employed', greatest(j, 1), least(length('Self Employed'), j + length(k) - 1) - greatest(j, 1) + 1)), lambda w: 200.0 * list_reduce(list_transform(range(1, length(w) + 1), lambda i: substr(w, i, 1)), lambda prev, c: list_reduce(range(1, length(k) + 1), lambda acc, j: list_append(acc, CASE WHEN substr(k, j, 1) = c THEN prev[j] + 1 ELSE greatest(prev[j + 1], acc[j]) END), [0]), list_transform(range(0, length(k) + 1), lambda k: 0))[-1] / (length(k) + length(w)))) WHEN length(k) > length('Self Employed') THEN list_max(list_transform(list_transform(range(2 - length('Self Employed'), length(k) + 1), lambda j: substr(k, greatest(j, 1), least(length(k), j + length('Self Employed') - 1) - greatest(j, 1) + 1)), lambda w: 200.0 * list_reduce(list_transform(range(1, length(w) + 1), lambda i: substr(w, i, 1)), lambda prev, c: list_reduce(range(1, length('Self Employed') + 1), lambda acc, j: list_append(acc, CASE WHEN substr('Self Employed', j, 1) = c THEN prev[j] + 1 ELSE greatest(prev[j + 1], acc[j]) END), [0]), list_transform(range(0, length('Self Employed') + 1), lambda k: 0))[-1] / (length('Self Employed') + length(w)))) ELSE greatest(list_max(list_transform(list_transform(range(2 - length(k), length('Self Employed') + 1), lambda j: substr('Self Employed', greatest(j, 1), least(length('Self Employed'), j + length(k) - 1) - greatest(j, 1) + 1)), lambda w: 200.0 * list_reduce(list_transform(range(1, length(w) + 1), lambda i: substr(w, i, 1)), lambda prev, c: list_reduce(range(1, length(k) + 1), lambda acc, j: list_append(acc, CASE WHEN substr(k, j, 1) = c THEN prev[j] + 1 ELSE greatest(prev[j + 1], acc[j]) END), [0]), list_transform(range(0, length(k) + 1), lambda k: 0))[-1] / (length(k) + length(w)))), list_max(list_transform(list_transform(range(2 - length('Self Employed'), length(k) + 1), lambda j: substr(k, greatest(j, 1), least(length(k), j + length('Self Employed') - 1) - greatest(j, 1) + 1)), lambda w: 200.0 * list_reduce(list_transform(range(1, length(w) + 1), lambda i: substr(w, i, 1)), lambda prev, c: list_reduce(range(1, length('Self Employed') + 1), lambda acc, j: list_append(acc, CASE WHEN substr('Self Employed', j, 1) = c THEN prev[j] + 1 ELSE greatest(prev[j + 1], acc[j]) END), [0]), list_transform(range(0, length('Self Employed') + 1), lambda k: 0))[-1] / (length('Self Employed') + length(w))))) END] AS sc FROM (SELECT DISTINCT lower(replace(replace(replace(coalesce(employment_type, ''), ' ', ''), '-', ''), '_', '')) AS k FROM demographics) d
        WHERE k <> '' AND k NOT IN ('ft', 'pt')) s
),
clean_demographics AS (SELECT "cust_id", "age", CASE WHEN regexp_full_match(replace(replace(annual_income, '$', ''), ',', ''), '\s*-?[0-9]+\s*') THEN TRY_CAST(regexp_replace(replace(replace(annual_income, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS BIGINT) END AS annual_income, "employment_length", CASE WHEN r.k = '' THEN NULL WHEN r.k = 'ft' THEN 'Full Time' WHEN r.k = 'pt' THEN 'Part Time' WHEN best_score > 70 THEN best_category END AS employment_type, "education", "marital_status", "num_dependents", "received_at", r."cust_id" AS r_cust_id, r."age" AS r_age, r."annual_income" AS r_annual_income, r."employment_length" AS r_employment_length, r."employment_type" AS r_employment_type, r."education" AS r_education, r."marital_status" AS r_marital_status, r."num_dependents" AS r_num_dependents, r."received_at" AS r_received_at FROM (SELECT *, lower(replace(replace(replace(coalesce(employment_type, ''), ' ', ''), '-', ''), '_', '')) AS k FROM demographics) r LEFT JOIN emp_scores USING (k)),
clean_application_metadata AS (SELECT *, "customer_ref" AS r_customer_ref, "application_id" AS r_application_id, "application_hour" AS r_application_hour, "application_day_of_week" AS r_application_day_of_week, "account_open_year" AS r_account_open_year, "preferred_contact" AS r_preferred_contact, "referral_code" AS r_referral_code, "account_status_code" AS r_account_status_code, "random_noise_1" AS r_random_noise_1, "num_login_sessions" AS r_num_login_sessions, "num_customer_service_calls" AS r_num_customer_service_calls, "has_mobile_app" AS r_has_mobile_app, "paperless_billing" AS r_paperless_billing, "default" AS r_default, "submitted_at" AS r_submitted_at, "received_at" AS r_received_at FROM application_metadata),
clean_financial_ratios AS (SELECT cust_num, CASE WHEN regexp_replace(replace(replace(monthly_income, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') IN ('', 'nan', 'NaN', 'NULL', 'null', 'n/a', 'N/A', 'NA', 'None') THEN NULL WHEN regexp_full_match(regexp_replace(replace(replace(monthly_income, '$', ''), ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(replace(replace(monthly_income, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN CAST(regexp_replace(replace(replace(monthly_income, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS monthly_income, CASE WHEN regexp_replace(replace(replace(existing_monthly_debt, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') IN ('', 'nan', 'NaN', 'NULL', 'null', 'n/a', 'N/A', 'NA', 'None') THEN NULL WHEN regexp_full_match(regexp_replace(replace(replace(existing_monthly_debt, '$', ''), ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(replace(replace(existing_monthly_debt, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN CAST(regexp_replace(replace(replace(existing_monthly_debt, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS existing_monthly_debt, CASE WHEN regexp_replace(replace(replace(monthly_payment, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') IN ('', 'nan', 'NaN', 'NULL', 'null', 'n/a', 'N/A', 'NA', 'None') THEN NULL WHEN regexp_full_match(regexp_replace(replace(replace(monthly_payment, '$', ''), ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(replace(replace(monthly_payment, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN CAST(regexp_replace(replace(replace(monthly_payment, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS monthly_payment, CASE WHEN regexp_replace(replace(replace(debt_to_income_ratio, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') IN ('', 'nan', 'NaN', 'NULL', 'null', 'n/a', 'N/A', 'NA', 'None') THEN NULL WHEN regexp_full_match(regexp_replace(replace(replace(debt_to_income_ratio, '$', ''), ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(replace(replace(debt_to_income_ratio, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN CAST(regexp_replace(replace(replace(debt_to_income_ratio, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS debt_to_income_ratio, CASE WHEN regexp_replace(replace(replace(debt_service_ratio, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') IN ('', 'nan', 'NaN', 'NULL', 'null', 'n/a', 'N/A', 'NA', 'None') THEN NULL WHEN regexp_full_match(regexp_replace(replace(replace(debt_service_ratio, '$', ''), ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(replace(replace(debt_service_ratio, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN CAST(regexp_replace(replace(replace(debt_service_ratio, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS debt_service_ratio, CASE WHEN regexp_replace(replace(replace(payment_to_income_ratio, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') IN ('', 'nan', 'NaN', 'NULL', 'null', 'n/a', 'N/A', 'NA', 'None') THEN NULL WHEN regexp_full_match(regexp_replace(replace(replace(payment_to_income_ratio, '$', ''), ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(replace(replace(payment_to_income_ratio, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN CAST(regexp_replace(replace(replace(payment_to_income_ratio, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS payment_to_income_ratio, CASE WHEN regexp_replace(replace(replace(credit_utilization, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') IN ('', 'nan', 'NaN', 'NULL', 'null', 'n/a', 'N/A', 'NA', 'None') THEN NULL WHEN regexp_full_match(regexp_replace(replace(replace(credit_utilization, '$', ''), ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(replace(replace(credit_utilization, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN CAST(regexp_replace(replace(replace(credit_utilization, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS credit_utilization, CASE WHEN regexp_replace(replace(replace(revolving_balance, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') IN ('', 'nan', 'NaN', 'NULL', 'null', 'n/a', 'N/A', 'NA', 'None') THEN NULL WHEN regexp_full_match(regexp_replace(replace(replace(revolving_balance, '$', ''), ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(replace(replace(revolving_balance, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN CAST(regexp_replace(replace(replace(revolving_balance, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS revolving_balance, CASE WHEN regexp_replace(replace(replace(credit_usage_amount, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') IN ('', 'nan', 'NaN', 'NULL', 'null', 'n/a', 'N/A', 'NA', 'None') THEN NULL WHEN regexp_full_match(regexp_replace(replace(replace(credit_usage_amount, '$', ''), ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(replace(replace(credit_usage_amount, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN CAST(regexp_replace(replace(replace(credit_usage_amount, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS credit_usage_amount, CASE WHEN regexp_replace(replace(replace(available_credit, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') IN ('', 'nan', 'NaN', 'NULL', 'null', 'n/a', 'N/A', 'NA', 'None') THEN NULL WHEN regexp_full_match(regexp_replace(replace(replace(available_credit, '$', ''), ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(replace(replace(available_credit, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN CAST(regexp_replace(replace(replace(available_credit, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS available_credit, CASE WHEN regexp_replace(replace(replace(total_monthly_debt_payment, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') IN ('', 'nan', 'NaN', 'NULL', 'null', 'n/a', 'N/A', 'NA', 'None') THEN NULL WHEN regexp_full_match(regexp_replace(replace(replace(total_monthly_debt_payment, '$', ''), ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(replace(replace(total_monthly_debt_payment, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN CAST(regexp_replace(replace(replace(total_monthly_debt_payment, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS total_monthly_debt_payment, CASE WHEN regexp_replace(replace(replace(annual_debt_payment, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') IN ('', 'nan', 'NaN', 'NULL', 'null', 'n/a', 'N/A', 'NA', 'None') THEN NULL WHEN regexp_full_match(regexp_replace(replace(replace(annual_debt_payment, '$', ''), ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(replace(replace(annual_debt_payment, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN CAST(regexp_replace(replace(replace(annual_debt_payment, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS annual_debt_payment, CASE WHEN regexp_replace(replace(replace(loan_to_annual_income, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') IN ('', 'nan', 'NaN', 'NULL', 'null', 'n/a', 'N/A', 'NA', 'None') THEN NULL WHEN regexp_full_match(regexp_replace(replace(replace(loan_to_annual_income, '$', ''), ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(replace(replace(loan_to_annual_income, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN CAST(regexp_replace(replace(replace(loan_to_annual_income, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS loan_to_annual_income, CASE WHEN regexp_replace(replace(replace(total_debt_amount, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') IN ('', 'nan', 'NaN', 'NULL', 'null', 'n/a', 'N/A', 'NA', 'None') THEN NULL WHEN regexp_full_match(regexp_replace(replace(replace(total_debt_amount, '$', ''), ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(replace(replace(total_debt_amount, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN CAST(regexp_replace(replace(replace(total_debt_amount, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS total_debt_amount, CASE WHEN regexp_replace(replace(replace(monthly_free_cash_flow, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') IN ('', 'nan', 'NaN', 'NULL', 'null', 'n/a', 'N/A', 'NA', 'None') THEN NULL WHEN regexp_full_match(regexp_replace(replace(replace(monthly_free_cash_flow, '$', ''), ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(replace(replace(monthly_free_cash_flow, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN CAST(regexp_replace(replace(replace(monthly_free_cash_flow, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS monthly_free_cash_flow, received_at, "cust_num" AS r_cust_num, "monthly_income" AS r_monthly_income, "existing_monthly_debt" AS r_existing_monthly_debt, "monthly_payment" AS r_monthly_payment, "debt_to_income_ratio" AS r_debt_to_income_ratio, "debt_service_ratio" AS r_debt_service_ratio, "payment_to_income_ratio" AS r_payment_to_income_ratio, "credit_utilization" AS r_credit_utilization, "revolving_balance" AS r_revolving_balance, "credit_usage_amount" AS r_credit_usage_amount, "available_credit" AS r_available_credit, "total_monthly_debt_payment" AS r_total_monthly_debt_payment, "annual_debt_payment" AS r_annual_debt_payment, "loan_to_annual_income" AS r_loan_to_annual_income, "total_debt_amount" AS r_total_debt_amount, "monthly_free_cash_flow" AS r_monthly_free_cash_flow, "received_at" AS r_received_at FROM financial_ratios),
loan_scores AS (
  SELECT k, ['Credit Card', 'Home Loan', 'Mortgage', 'Personal Loan'][list_position(sc, list_max(sc))] AS best_category, list_max(sc) AS best_score
  FROM (SELECT k, [CASE WHEN length(k) < length('Credit Card') THEN list_max(list_transform(list_transform(range(2 - length(k), length('Credit Card') + 1), lambda j: substr('Credit Card', greatest(j, 1), least(length('Credit Card'), j + length(k) - 1) - greatest(j, 1) + 1)), lambda w: 200.0 * list_reduce(list_transform(range(1, length(w) + 1), lambda i: substr(w, i, 1)), lambda prev, c: list_reduce(range(1, length(k) + 1), lambda acc, j: list_append(acc, CASE WHEN substr(k, j, 1) = c THEN prev[j] + 1 ELSE greatest(prev[j + 1], acc[j]) END), [0]), list_transform(range(0, length(k) + 1), lambda k: 0))[-1] / (length(k) + length(w)))) WHEN length(k) > length('Credit Card') THEN list_max(list_transform(list_transform(range(2 - length('Credit Card'), length(k) + 1), lambda j: substr(k, greatest(j, 1), least(length(k), j + length('Credit Card') - 1) - greatest(j, 1) + 1)), lambda w: 200.0 * list_reduce(list_transform(range(1, length(w) + 1), lambda i: substr(w, i, 1)), lambda prev, c: list_reduce(range(1, length('Credit Card') + 1), lambda acc, j: list_append(acc, CASE WHEN substr('Credit Card', j, 1) = c THEN prev[j] + 1 ELSE greatest(prev[j + 1], acc[j]) END), [0]), list_transform(range(0, length('Credit Card') + 1), lambda k: 0))[-1] / (length('Credit Card') + length(w)))) ELSE greatest(list_max(list_transform(list_transform(range(2 - length(k), length('Credit Card') + 1), lambda j: substr('Credit Card', greatest(j, 1), least(length('Credit Card'), j + length(k) - 1) - greatest(j, 1) + 1)), lambda w: 200.0 * list_reduce(list_transform(range(1, length(w) + 1), lambda i: substr(w, i, 1)), lambda prev, c: list_reduce(range(1, length(k) + 1), lambda acc, j: list_append(acc, CASE WHEN substr(k, j, 1) = c THEN prev[j] + 1 ELSE greatest(prev[j + 1], acc[j]) END), [0]), list_transform(range(0, length(k) + 1), lambda k: 0))[-1] / (length(k) + length(w)))), list_max(list_transform(list_transform(range(2 - length('Credit Card'), length(k) + 1), lambda j: substr(k, greatest(j, 1), least(length(k), j + length('Credit Card') - 1) - greatest(j, 1) + 1)), lambda w: 200.0 * list_reduce(list_transform(range(1, length(w) + 1), lambda i: substr(w, i, 1)), lambda prev, c: list_reduce(range(1, length('Credit Card') + 1), lambda acc, j: list_append(acc, CASE WHEN substr('Credit Card', j, 1) = c THEN prev[j] + 1 ELSE greatest(prev[j + 1], acc[j]) END), [0]), list_transform(range(0, length('Credit Card') + 1), lambda k: 0))[-1] / (length('Credit Card') + length(w))))) END, CASE WHEN length(k) < length('Home Loan') THEN list_max(list_transform(list_transform(range(2 - length(k), length('Home Loan') + 1), lambda j: substr('Home Loan', greatest(j, 1), least(length('Home Loan'), j + length(k) - 1) - greatest(j, 1) + 1)), lambda w: 200.0 * list_reduce(list_transform(range(1, length(w) + 1), lambda i: substr(w, i, 1)), lambda prev, c: list_reduce(range(1, length(k) + 1), lambda acc, j: list_append(acc, CASE WHEN substr(k, j, 1) = c THEN prev[j] + 1 ELSE greatest(prev[j + 1], acc[j]) END), [0]), list_transform(range(0, length(k) + 1), lambda k: 0))[-1] / (length(k) + length(w)))) WHEN length(k) > length('Home Loan') THEN list_max(list_transform(list_transform(range(2 - length('Home Loan'), length(k) + 1), lambda j: substr(k, greatest(j, 1), least(length(k), j + length('Home Loan') - 1) - greatest(j, 1) + 1)), lambda w: 200.0 * list_reduce(list_transform(range(1, length(w) + 1), lambda i: substr(w, i, 1)), lambda prev, c: list_reduce(range(1, length('Home Loan') + 1), lambda acc, j: list_append(acc, CASE WHEN substr('Home Loan', j, 1) = c THEN prev[j] + 1 ELSE greatest(prev[j + 1], acc[j]) END), [0]), list_transform(range(0, length('Home Loan') + 1), lambda k: 0))[-1] / (length('Home Loan') + length(w)))) ELSE greatest(list_max(list_transform(list_transform(range(2 - length(k), length('Home Loan') + 1), lambda j: substr('Home Loan', greatest(j, 1), least(length('Home Loan'), j + length(k) - 1) - greatest(j, 1) + 1)), lambda w: 200.0 * list_reduce(list_transform(range(1, length(w) + 1), lambda i: substr(w, i, 1)), lambda prev, c: list_reduce(range(1, length(k) + 1), lambda acc, j: list_append(acc, CASE WHEN substr(k, j, 1) = c THEN prev[j] + 1 ELSE greatest(prev[j + 1], acc[j]) END), [0]), list_transform(range(0, length(k) + 1), lambda k: 0))[-1] / (length(k) + length(w)))), list_max(list_transform(list_transform(range(2 - length('Home Loan'), length(k) + 1), lambda j: substr(k, greatest(j, 1), least(length(k), j + length('Home Loan') - 1) - greatest(j, 1) + 1)), lambda w: 200.0 * list_reduce(list_transform(range(1, length(w) + 1), lambda i: substr(w, i, 1)), lambda prev, c: list_reduce(range(1, length('Home Loan') + 1), lambda acc, j: list_append(acc, CASE WHEN substr('Home Loan', j, 1) = c THEN prev[j] + 1 ELSE greatest(prev[j + 1], acc[j]) END), [0]), list_transform(range(0, length('Home Loan') + 1), lambda k: 0))[-1] / (length('Home Loan') + length(w))))) END, CASE WHEN length(k) < length('Mortgage') THEN list_max(list_transform(list_transform(range(2 - length(k), length('Mortgage') + 1), lambda j: substr('Mortgage', greatest(j, 1), least(length('Mortgage'), j + length(k) - 1) - greatest(j, 1) + 1)), lambda w: 200.0 * list_reduce(list_transform(range(1, length(w) + 1), lambda i: substr(w, i, 1)), lambda prev, c: list_reduce(range(1, length(k) + 1), lambda acc, j: list_append(acc, CASE WHEN substr(k, j, 1) = c THEN prev[j] + 1 ELSE greatest(prev[j + 1], acc[j]) END), [0]), list_transform(range(0, length(k) + 1), lambda k: 0))[-1] / (length(k) + length(w)))) WHEN length(k) > length('Mortgage') THEN list_max(list_transform(list_transform(range(2 - length('Mortgage'), length(k) + 1), lambda j: substr(k, greatest(j, 1), least(length(k), j + length('Mortgage') - 1) - greatest(j, 1) + 1)), lambda w: 200.0 * list_reduce(list_transform(range(1, length(w) + 1), lambda i: substr(w, i, 1)), lambda prev, c: list_reduce(range(1, length('Mortgage') + 1), lambda acc, j: list_append(acc, CASE WHEN substr('Mortgage', j, 1) = c THEN prev[j] + 1 ELSE greatest(prev[j + 1], acc[j]) END), [0]), list_transform(range(0, length('Mortgage') + 1), lambda k: 0))[-1] / (length('Mortgage') + length(w)))) ELSE greatest(list_max(list_transform(list_transform(range(2 - length(k), length('Mortgage') + 1), lambda j: substr('Mortgage', greatest(j, 1), least(length('Mortgage'), j + length(k) - 1) - greatest(j, 1) + 1)), lambda w: 200.0 * list_reduce(list_transform(range(1, length(w) + 1), lambda i: substr(w, i, 1)), lambda prev, c: list_reduce(range(1, length(k) + 1), lambda acc, j: list_append(acc, CASE WHEN substr(k, j, 1) = c THEN prev[j] + 1 ELSE greatest(prev[j + 1], acc[j]) END), [0]), list_transform(range(0, length(k) + 1), lambda k: 0))[-1] / (length(k) + length(w)))), list_max(list_transform(list_transform(range(2 - length('Mortgage'), length(k) + 1), lambda j: substr(k, greatest(j, 1), least(length(k), j + length('Mortgage') - 1) - greatest(j, 1) + 1)), lambda w: 200.0 * list_reduce(list_transform(range(1, length(w) + 1), lambda i: substr(w, i, 1)), lambda prev, c: list_reduce(range(1, length('Mortgage') + 1), lambda acc, j: list_append(acc, CASE WHEN substr('Mortgage', j, 1) = c THEN prev[j] + 1 ELSE greatest(prev[j + 1], acc[j]) END), [0]), list_transform(range(0, length('Mortgage') + 1), lambda k: 0))[-1] / (length('Mortgage') + length(w))))) END, CASE WHEN length(k) < length('Personal Loan') THEN list_max(list_transform(list_transform(range(2 - length(k), length('Personal Loan') + 1), lambda j: substr('Personal Loan', greatest(j, 1), least(length('Personal Loan'), j + length(k) - 1) - greatest(j, 1) + 1)), lambda w: 200.0 * list_reduce(list_transform(range(1, length(w) + 1), lambda i: substr(w, i, 1)), lambda prev, c: list_reduce(range(1, length(k) + 1), lambda acc, j: list_append(acc, CASE WHEN substr(k, j, 1) = c THEN prev[j] + 1 ELSE greatest(prev[j + 1], acc[j]) END), [0]), list_transform(range(0, length(k) + 1), lambda k: 0))[-1] / (length(k) + length(w)))) WHEN length(k) > length('Personal Loan') THEN list_max(list_transform(list_transform(range(2 - length('Personal Loan'), length(k) + 1), lambda j: substr(k, greatest(j, 1), least(length(k), j + length('Personal Loan') - 1) - greatest(j, 1) + 1)), lambda w: 200.0 * list_reduce(list_transform(range(1, length(w) + 1), lambda i: substr(w, i, 1)), lambda prev, c: list_reduce(range(1, length('Personal Loan') + 1), lambda acc, j: list_append(acc, CASE WHEN substr('Personal Loan', j, 1) = c THEN prev[j] + 1 ELSE greatest(prev[j + 1], acc[j]) END), [0]), list_transform(range(0, length('Personal Loan') + 1), lambda k: 0))[-1] / (length('Personal Loan') + length(w)))) ELSE greatest(list_max(list_transform(list_transform(range(2 - length(k), length('Personal Loan') + 1), lambda j: substr('Personal Loan', greatest(j, 1), least(length('Personal Loan'), j + length(k) - 1) - greatest(j, 1) + 1)), lambda w: 200.0 * list_reduce(list_transform(range(1, length(w) + 1), lambda i: substr(w, i, 1)), lambda prev, c: list_reduce(range(1, length(k) + 1), lambda acc, j: list_append(acc, CASE WHEN substr(k, j, 1) = c THEN prev[j] + 1 ELSE greatest(prev[j + 1], acc[j]) END), [0]), list_transform(range(0, length(k) + 1), lambda k: 0))[-1] / (length(k) + length(w)))), list_max(list_transform(list_transform(range(2 - length('Personal Loan'), length(k) + 1), lambda j: substr(k, greatest(j, 1), least(length(k), j + length('Personal Loan') - 1) - greatest(j, 1) + 1)), lambda w: 200.0 * list_reduce(list_transform(range(1, length(w) + 1), lambda i: substr(w, i, 1)), lambda prev, c: list_reduce(range(1, length('Personal Loan') + 1), lambda acc, j: list_append(acc, CASE WHEN substr('Personal Loan', j, 1) = c THEN prev[j] + 1 ELSE greatest(prev[j + 1], acc[j]) END), [0]), list_transform(range(0, length('Personal Loan') + 1), lambda k: 0))[-1] / (length('Personal Loan') + length(w))))) END] AS sc FROM (SELECT DISTINCT lower(replace(replace(replace(coalesce(loan_type, ''), ' ', ''), '-', ''), '_', '')) AS k FROM loan_details) d
        WHERE k <> '' AND k NOT IN ('cc', 'hl', 'pl')) s
),
clean_loan_details AS (SELECT "customer_id", CASE WHEN r.k = '' THEN NULL WHEN r.k = 'cc' THEN 'Credit Card' WHEN r.k = 'hl' THEN 'Home Loan' WHEN r.k = 'pl' THEN 'Personal Loan' WHEN best_score >= 70 THEN best_category END AS loan_type, CASE WHEN regexp_full_match(replace(replace(loan_amount, '$', ''), ',', ''), '\s*-?[0-9]+\s*') THEN TRY_CAST(regexp_replace(replace(replace(loan_amount, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS BIGINT) END AS loan_amount, "loan_term", "interest_rate", "loan_purpose", "loan_to_value_ratio", "origination_channel", "loan_officer_id", "marketing_campaign", "received_at", r."customer_id" AS r_customer_id, r."loan_type" AS r_loan_type, r."loan_amount" AS r_loan_amount, r."loan_term" AS r_loan_term, r."interest_rate" AS r_interest_rate, r."loan_purpose" AS r_loan_purpose, r."loan_to_value_ratio" AS r_loan_to_value_ratio, r."origination_channel" AS r_origination_channel, r."loan_officer_id" AS r_loan_officer_id, r."marketing_campaign" AS r_marketing_campaign, r."received_at" AS r_received_at FROM (SELECT *, lower(replace(replace(replace(coalesce(loan_type, ''), ' ', ''), '-', ''), '_', '')) AS k FROM loan_details) r LEFT JOIN loan_scores USING (k)),
clean_credit_history AS (SELECT customer_number, credit_score, num_credit_accounts, oldest_credit_line_age, round_even(oldest_account_age_months * 10, 0) / 10 AS oldest_account_age_months, total_credit_limit, num_delinquencies_2yrs, num_inquiries_6mo, recent_inquiry_count, num_public_records, num_collections, account_diversity_index, received_at, "customer_number" AS r_customer_number, "credit_score" AS r_credit_score, "num_credit_accounts" AS r_num_credit_accounts, "oldest_credit_line_age" AS r_oldest_credit_line_age, "oldest_account_age_months" AS r_oldest_account_age_months, "total_credit_limit" AS r_total_credit_limit, "num_delinquencies_2yrs" AS r_num_delinquencies_2yrs, "num_inquiries_6mo" AS r_num_inquiries_6mo, "recent_inquiry_count" AS r_recent_inquiry_count, "num_public_records" AS r_num_public_records, "num_collections" AS r_num_collections, "account_diversity_index" AS r_account_diversity_index, "received_at" AS r_received_at FROM credit_history),
clean_geographic_data AS (SELECT *, "id" AS r_id, "state" AS r_state, "regional_unemployment_rate" AS r_regional_unemployment_rate, "regional_median_income" AS r_regional_median_income, "regional_median_rent" AS r_regional_median_rent, "housing_price_index" AS r_housing_price_index, "cost_of_living_index" AS r_cost_of_living_index, "previous_zip_code" AS r_previous_zip_code, "received_at" AS r_received_at FROM geographic_data),
customer_staged AS (
  SELECT CAST("cust_id" AS BIGINT) AS customer_id, TRY_CAST("age" AS SMALLINT) AS age, TRY_CAST("annual_income" AS DECIMAL(18,2)) AS annual_income_amt, TRY_CAST(CAST("employment_length" AS VARCHAR) AS DECIMAL(5,2)) AS employment_length_yrs, lower(trim(replace(replace("employment_type", '_', ' '), '-', ' '))) AS employment_type, "education" AS education_level, lower(trim("marital_status")) AS marital_status, TRY_CAST("num_dependents" AS SMALLINT) AS dependents_count, received_at, r_cust_id, r_age, r_annual_income, r_employment_length, r_employment_type, r_education, r_marital_status, r_num_dependents, r_received_at,
         ("cust_id" IS NULL) AS null_key, (coalesce(false, false) OR coalesce(("age" < 0 OR "age" > 255), false) OR coalesce(("annual_income" IS NOT NULL AND TRY_CAST("annual_income" AS DECIMAL(18,2)) IS NULL), false) OR coalesce(("employment_length" IS NOT NULL AND TRY_CAST(CAST("employment_length" AS VARCHAR) AS DECIMAL(5,2)) IS NULL), false) OR coalesce((length(lower(trim(replace(replace("employment_type", '_', ' '), '-', ' ')))) > 30), false) OR coalesce((length("education") > 30), false) OR coalesce((length(lower(trim("marital_status"))) > 20), false) OR coalesce(("num_dependents" < 0 OR "num_dependents" > 255), false)) AS type_break
  FROM clean_demographics c
),
customer_rows AS (
  SELECT s.*, false AS is_orphan,
         CASE WHEN s.null_key THEN 'null_key' WHEN s.type_break THEN 'type' WHEN false THEN 'orphan' END AS invalid
  FROM customer_staged s
),
customer_versions AS (
  SELECT customer_id, received_at, count(*) AS n
  FROM (SELECT DISTINCT customer_id, age, annual_income_amt, employment_length_yrs, employment_type, education_level, marital_status, dependents_count, received_at FROM customer_rows WHERE invalid IS NULL) v
  GROUP BY customer_id, received_at
),
customer_verdicts AS (
  SELECT r.*, coalesce(r.invalid, CASE WHEN v.n > 1 THEN 'conflict' END) AS reason
  FROM customer_rows r LEFT JOIN customer_versions v USING (customer_id, received_at)
),
customer_final AS (
  SELECT customer_id, age, annual_income_amt, employment_length_yrs, employment_type, education_level, marital_status, dependents_count FROM (
    SELECT DISTINCT customer_id, age, annual_income_amt, employment_length_yrs, employment_type, education_level, marital_status, dependents_count, received_at FROM customer_verdicts WHERE reason IS NULL
  ) a QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY received_at DESC) = 1
),
customer_since AS (SELECT customer_id, min(received_at) AS since FROM customer_verdicts WHERE reason IS NULL GROUP BY customer_id),
application_staged AS (
  SELECT CAST("customer_ref" AS BIGINT) AS customer_id, CAST("application_id" AS BIGINT) AS application_id, TRY_CAST("application_hour" AS SMALLINT) AS application_hour, TRY_CAST("application_day_of_week" AS SMALLINT) AS application_dow, TRY_CAST("account_open_year" AS SMALLINT) AS account_open_year, lower(trim("preferred_contact")) AS preferred_contact_method, trim("referral_code") AS referral_code, "account_status_code" AS account_status_code, CAST("random_noise_1" AS DOUBLE) AS random_noise_1, TRY_CAST("num_login_sessions" AS SMALLINT) AS login_sessions_count, TRY_CAST("num_customer_service_calls" AS SMALLINT) AS customer_service_calls_count, coalesce("has_mobile_app" = 1, false) AS has_mobile_app_flag, coalesce("paperless_billing" = 1, false) AS paperless_billing_flag, coalesce("default" = 1, false) AS default_flag, received_at, r_customer_ref, r_application_id, r_application_hour, r_application_day_of_week, r_account_open_year, r_preferred_contact, r_referral_code, r_account_status_code, r_random_noise_1, r_num_login_sessions, r_num_customer_service_calls, r_has_mobile_app, r_paperless_billing, r_default, r_submitted_at, r_received_at,
         ("customer_ref" IS NULL OR "application_id" IS NULL) AS null_key, (coalesce(false, false) OR coalesce(false, false) OR coalesce(("application_hour" < 0 OR "application_hour" > 255), false) OR coalesce(("application_day_of_week" < 0 OR "application_day_of_week" > 255), false) OR coalesce(("account_open_year" < -32768 OR "account_open_year" > 32767), false) OR coalesce((length(lower(trim("preferred_contact"))) > 50), false) OR coalesce((length(trim("referral_code")) > 50), false) OR coalesce((length("account_status_code") > 20), false) OR coalesce(false, false) OR coalesce(("num_login_sessions" < 0 OR "num_login_sessions" > 255), false) OR coalesce(("num_customer_service_calls" < 0 OR "num_customer_service_calls" > 255), false) OR coalesce(false, false) OR coalesce(false, false) OR coalesce(false, false)) AS type_break
  FROM clean_application_metadata c
),
application_rows AS (
  SELECT s.*, (s.customer_id IS NOT NULL AND (cs.since IS NULL OR cs.since > s.received_at)) AS is_orphan,
         CASE WHEN s.null_key THEN 'null_key' WHEN s.type_break THEN 'type' WHEN (s.customer_id IS NOT NULL AND (cs.since IS NULL OR cs.since > s.received_at)) THEN 'orphan' END AS invalid
  FROM application_staged s LEFT JOIN customer_since cs ON cs.customer_id = s.customer_id
),
application_versions AS (
  SELECT customer_id, application_id, received_at, count(*) AS n
  FROM (SELECT DISTINCT customer_id, application_id, application_hour, application_dow, account_open_year, preferred_contact_method, referral_code, account_status_code, random_noise_1, login_sessions_count, customer_service_calls_count, has_mobile_app_flag, paperless_billing_flag, default_flag, received_at FROM application_rows WHERE invalid IS NULL) v
  GROUP BY customer_id, application_id, received_at
),
application_verdicts AS (
  SELECT r.*, coalesce(r.invalid, CASE WHEN v.n > 1 THEN 'conflict' END) AS reason
  FROM application_rows r LEFT JOIN application_versions v USING (customer_id, application_id, received_at)
),
application_final AS (
  SELECT customer_id, application_id, application_hour, application_dow, account_open_year, preferred_contact_method, referral_code, account_status_code, random_noise_1, login_sessions_count, customer_service_calls_count, has_mobile_app_flag, paperless_billing_flag, default_flag FROM (
    SELECT DISTINCT customer_id, application_id, application_hour, application_dow, account_open_year, preferred_contact_method, referral_code, account_status_code, random_noise_1, login_sessions_count, customer_service_calls_count, has_mobile_app_flag, paperless_billing_flag, default_flag, received_at FROM application_verdicts WHERE reason IS NULL
  ) a QUALIFY row_number() OVER (PARTITION BY customer_id, application_id ORDER BY received_at DESC) = 1
),
financial_profile_staged AS (
  SELECT CAST("cust_num" AS BIGINT) AS customer_id, TRY_CAST(CAST("monthly_income" AS VARCHAR) AS DECIMAL(18,2)) AS monthly_income_amt, TRY_CAST(CAST("existing_monthly_debt" AS VARCHAR) AS DECIMAL(18,2)) AS existing_monthly_debt_amt, TRY_CAST(CAST("monthly_payment" AS VARCHAR) AS DECIMAL(18,2)) AS loan_monthly_payment_amt, TRY_CAST(CAST("debt_to_income_ratio" AS VARCHAR) AS DECIMAL(10,4)) AS debt_to_income_ratio, TRY_CAST(CAST("debt_service_ratio" AS VARCHAR) AS DECIMAL(10,4)) AS debt_service_ratio, TRY_CAST(CAST("payment_to_income_ratio" AS VARCHAR) AS DECIMAL(10,4)) AS payment_to_income_ratio, TRY_CAST(CAST("credit_utilization" AS VARCHAR) AS DECIMAL(10,4)) AS credit_utilization_ratio, TRY_CAST(CAST("revolving_balance" AS VARCHAR) AS DECIMAL(18,2)) AS revolving_balance_amt, TRY_CAST(CAST("credit_usage_amount" AS VARCHAR) AS DECIMAL(18,2)) AS credit_usage_amt, TRY_CAST(CAST("available_credit" AS VARCHAR) AS DECIMAL(18,2)) AS available_credit_amt, TRY_CAST(CAST("total_monthly_debt_payment" AS VARCHAR) AS DECIMAL(18,2)) AS total_monthly_debt_payment_amt, TRY_CAST(CAST("annual_debt_payment" AS VARCHAR) AS DECIMAL(18,2)) AS annual_debt_payment_amt, TRY_CAST(CAST("loan_to_annual_income" AS VARCHAR) AS DECIMAL(10,4)) AS loan_to_annual_income_ratio, TRY_CAST(CAST("total_debt_amount" AS VARCHAR) AS DECIMAL(18,2)) AS total_debt_amt, TRY_CAST(CAST("monthly_free_cash_flow" AS VARCHAR) AS DECIMAL(18,2)) AS monthly_free_cash_flow_amt, received_at, r_cust_num, r_monthly_income, r_existing_monthly_debt, r_monthly_payment, r_debt_to_income_ratio, r_debt_service_ratio, r_payment_to_income_ratio, r_credit_utilization, r_revolving_balance, r_credit_usage_amount, r_available_credit, r_total_monthly_debt_payment, r_annual_debt_payment, r_loan_to_annual_income, r_total_debt_amount, r_monthly_free_cash_flow, r_received_at,
         ("cust_num" IS NULL) AS null_key, (coalesce(false, false) OR coalesce(("monthly_income" IS NOT NULL AND TRY_CAST(CAST("monthly_income" AS VARCHAR) AS DECIMAL(18,2)) IS NULL), false) OR coalesce(("existing_monthly_debt" IS NOT NULL AND TRY_CAST(CAST("existing_monthly_debt" AS VARCHAR) AS DECIMAL(18,2)) IS NULL), false) OR coalesce(("monthly_payment" IS NOT NULL AND TRY_CAST(CAST("monthly_payment" AS VARCHAR) AS DECIMAL(18,2)) IS NULL), false) OR coalesce(("debt_to_income_ratio" IS NOT NULL AND TRY_CAST(CAST("debt_to_income_ratio" AS VARCHAR) AS DECIMAL(10,4)) IS NULL), false) OR coalesce(("debt_service_ratio" IS NOT NULL AND TRY_CAST(CAST("debt_service_ratio" AS VARCHAR) AS DECIMAL(10,4)) IS NULL), false) OR coalesce(("payment_to_income_ratio" IS NOT NULL AND TRY_CAST(CAST("payment_to_income_ratio" AS VARCHAR) AS DECIMAL(10,4)) IS NULL), false) OR coalesce(("credit_utilization" IS NOT NULL AND TRY_CAST(CAST("credit_utilization" AS VARCHAR) AS DECIMAL(10,4)) IS NULL), false) OR coalesce(("revolving_balance" IS NOT NULL AND TRY_CAST(CAST("revolving_balance" AS VARCHAR) AS DECIMAL(18,2)) IS NULL), false) OR coalesce(("credit_usage_amount" IS NOT NULL AND TRY_CAST(CAST("credit_usage_amount" AS VARCHAR) AS DECIMAL(18,2)) IS NULL), false) OR coalesce(("available_credit" IS NOT NULL AND TRY_CAST(CAST("available_credit" AS VARCHAR) AS DECIMAL(18,2)) IS NULL), false) OR coalesce(("total_monthly_debt_payment" IS NOT NULL AND TRY_CAST(CAST("total_monthly_debt_payment" AS VARCHAR) AS DECIMAL(18,2)) IS NULL), false) OR coalesce(("annual_debt_payment" IS NOT NULL AND TRY_CAST(CAST("annual_debt_payment" AS VARCHAR) AS DECIMAL(18,2)) IS NULL), false) OR coalesce(("loan_to_annual_income" IS NOT NULL AND TRY_CAST(CAST("loan_to_annual_income" AS VARCHAR) AS DECIMAL(10,4)) IS NULL), false) OR coalesce(("total_debt_amount" IS NOT NULL AND TRY_CAST(CAST("total_debt_amount" AS VARCHAR) AS DECIMAL(18,2)) IS NULL), false) OR coalesce(("monthly_free_cash_flow" IS NOT NULL AND TRY_CAST(CAST("monthly_free_cash_flow" AS VARCHAR) AS DECIMAL(18,2)) IS NULL), false)) AS type_break
  FROM clean_financial_ratios c
),
financial_profile_rows AS (
  SELECT s.*, (s.customer_id IS NOT NULL AND (cs.since IS NULL OR cs.since > s.received_at)) AS is_orphan,
         CASE WHEN s.null_key THEN 'null_key' WHEN s.type_break THEN 'type' WHEN (s.customer_id IS NOT NULL AND (cs.since IS NULL OR cs.since > s.received_at)) THEN 'orphan' END AS invalid
  FROM financial_profile_staged s LEFT JOIN customer_since cs ON cs.customer_id = s.customer_id
),
financial_profile_versions AS (
  SELECT customer_id, received_at, count(*) AS n
  FROM (SELECT DISTINCT customer_id, monthly_income_amt, existing_monthly_debt_amt, loan_monthly_payment_amt, debt_to_income_ratio, debt_service_ratio, payment_to_income_ratio, credit_utilization_ratio, revolving_balance_amt, credit_usage_amt, available_credit_amt, total_monthly_debt_payment_amt, annual_debt_payment_amt, loan_to_annual_income_ratio, total_debt_amt, monthly_free_cash_flow_amt, received_at FROM financial_profile_rows WHERE invalid IS NULL) v
  GROUP BY customer_id, received_at
),
financial_profile_verdicts AS (
  SELECT r.*, coalesce(r.invalid, CASE WHEN v.n > 1 THEN 'conflict' END) AS reason
  FROM financial_profile_rows r LEFT JOIN financial_profile_versions v USING (customer_id, received_at)
),
financial_profile_final AS (
  SELECT customer_id, monthly_income_amt, existing_monthly_debt_amt, loan_monthly_payment_amt, debt_to_income_ratio, debt_service_ratio, payment_to_income_ratio, credit_utilization_ratio, revolving_balance_amt, credit_usage_amt, available_credit_amt, total_monthly_debt_payment_amt, annual_debt_payment_amt, loan_to_annual_income_ratio, total_debt_amt, monthly_free_cash_flow_amt FROM (
    SELECT DISTINCT customer_id, monthly_income_amt, existing_monthly_debt_amt, loan_monthly_payment_amt, debt_to_income_ratio, debt_service_ratio, payment_to_income_ratio, credit_utilization_ratio, revolving_balance_amt, credit_usage_amt, available_credit_amt, total_monthly_debt_payment_amt, annual_debt_payment_amt, loan_to_annual_income_ratio, total_debt_amt, monthly_free_cash_flow_amt, received_at FROM financial_profile_verdicts WHERE reason IS NULL
  ) a QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY received_at DESC) = 1
),
loan_staged AS (
  SELECT CAST("customer_id" AS BIGINT) AS customer_id, CASE WHEN lower("loan_type") LIKE '%personal%' THEN 'personal' WHEN lower("loan_type") LIKE '%mortgage%' THEN 'mortgage' WHEN lower("loan_type") LIKE '%auto%' THEN 'auto' ELSE lower(trim("loan_type")) END AS loan_type, TRY_CAST("loan_amount" AS DECIMAL(18,2)) AS loan_amount_amt, TRY_CAST("loan_term" AS INTEGER) AS loan_term_months, TRY_CAST(CAST("interest_rate" AS VARCHAR) AS DECIMAL(6,3)) AS interest_rate_pct, "loan_purpose" AS loan_purpose, TRY_CAST(CAST("loan_to_value_ratio" AS VARCHAR) AS DECIMAL(10,4)) AS loan_to_value_ratio, lower(trim("origination_channel")) AS origination_channel, TRY_CAST("loan_officer_id" AS INTEGER) AS loan_officer_id, "marketing_campaign" AS marketing_campaign_code, received_at, r_customer_id, r_loan_type, r_loan_amount, r_loan_term, r_interest_rate, r_loan_purpose, r_loan_to_value_ratio, r_origination_channel, r_loan_officer_id, r_marketing_campaign, r_received_at,
         ("customer_id" IS NULL) AS null_key, (coalesce(false, false) OR coalesce((length(CASE WHEN lower("loan_type") LIKE '%personal%' THEN 'personal' WHEN lower("loan_type") LIKE '%mortgage%' THEN 'mortgage' WHEN lower("loan_type") LIKE '%auto%' THEN 'auto' ELSE lower(trim("loan_type")) END) > 30), false) OR coalesce(("loan_amount" IS NOT NULL AND TRY_CAST("loan_amount" AS DECIMAL(18,2)) IS NULL), false) OR coalesce(("loan_term" < -2147483648 OR "loan_term" > 2147483647), false) OR coalesce(("interest_rate" IS NOT NULL AND TRY_CAST(CAST("interest_rate" AS VARCHAR) AS DECIMAL(6,3)) IS NULL), false) OR coalesce((length("loan_purpose") > 100), false) OR coalesce(("loan_to_value_ratio" IS NOT NULL AND TRY_CAST(CAST("loan_to_value_ratio" AS VARCHAR) AS DECIMAL(10,4)) IS NULL), false) OR coalesce((length(lower(trim("origination_channel"))) > 30), false) OR coalesce(("loan_officer_id" < -2147483648 OR "loan_officer_id" > 2147483647), false) OR coalesce((length("marketing_campaign") > 50), false)) AS type_break
  FROM clean_loan_details c
),
loan_rows AS (
  SELECT s.*, (s.customer_id IS NOT NULL AND (cs.since IS NULL OR cs.since > s.received_at)) AS is_orphan,
         CASE WHEN s.null_key THEN 'null_key' WHEN s.type_break THEN 'type' WHEN (s.customer_id IS NOT NULL AND (cs.since IS NULL OR cs.since > s.received_at)) THEN 'orphan' END AS invalid
  FROM loan_staged s LEFT JOIN customer_since cs ON cs.customer_id = s.customer_id
),
loan_versions AS (
  SELECT customer_id, received_at, count(*) AS n
  FROM (SELECT DISTINCT customer_id, loan_type, loan_amount_amt, loan_term_months, interest_rate_pct, loan_purpose, loan_to_value_ratio, origination_channel, loan_officer_id, marketing_campaign_code, received_at FROM loan_rows WHERE invalid IS NULL) v
  GROUP BY customer_id, received_at
),
loan_verdicts AS (
  SELECT r.*, coalesce(r.invalid, CASE WHEN v.n > 1 THEN 'conflict' END) AS reason
  FROM loan_rows r LEFT JOIN loan_versions v USING (customer_id, received_at)
),
loan_final AS (
  SELECT customer_id, loan_type, loan_amount_amt, loan_term_months, interest_rate_pct, loan_purpose, loan_to_value_ratio, origination_channel, loan_officer_id, marketing_campaign_code FROM (
    SELECT DISTINCT customer_id, loan_type, loan_amount_amt, loan_term_months, interest_rate_pct, loan_purpose, loan_to_value_ratio, origination_channel, loan_officer_id, marketing_campaign_code, received_at FROM loan_verdicts WHERE reason IS NULL
  ) a QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY received_at DESC) = 1
),
credit_profile_staged AS (
  SELECT CAST("customer_number" AS BIGINT) AS customer_id, TRY_CAST("credit_score" AS INTEGER) AS credit_score, TRY_CAST("num_credit_accounts" AS INTEGER) AS num_credit_accounts, TRY_CAST(CAST("oldest_credit_line_age" AS VARCHAR) AS DECIMAL(6,2)) AS oldest_credit_line_age_yrs, TRY_CAST(CAST("oldest_account_age_months" AS VARCHAR) AS DECIMAL(6,2)) AS oldest_account_age_months, TRY_CAST(CAST("total_credit_limit" AS VARCHAR) AS DECIMAL(18,2)) AS total_credit_limit_amt, TRY_CAST(CAST("num_delinquencies_2yrs" AS VARCHAR) AS DECIMAL(6,2)) AS num_delinquencies_2yrs, TRY_CAST("num_inquiries_6mo" AS INTEGER) AS num_inquiries_6mo, TRY_CAST("recent_inquiry_count" AS INTEGER) AS recent_inquiry_count, TRY_CAST("num_public_records" AS INTEGER) AS num_public_records, TRY_CAST("num_collections" AS INTEGER) AS num_collections, TRY_CAST(CAST("account_diversity_index" AS VARCHAR) AS DECIMAL(6,3)) AS account_diversity_index, received_at, r_customer_number, r_credit_score, r_num_credit_accounts, r_oldest_credit_line_age, r_oldest_account_age_months, r_total_credit_limit, r_num_delinquencies_2yrs, r_num_inquiries_6mo, r_recent_inquiry_count, r_num_public_records, r_num_collections, r_account_diversity_index, r_received_at,
         ("customer_number" IS NULL) AS null_key, (coalesce(false, false) OR coalesce(("credit_score" < -2147483648 OR "credit_score" > 2147483647), false) OR coalesce(("num_credit_accounts" < -2147483648 OR "num_credit_accounts" > 2147483647), false) OR coalesce(("oldest_credit_line_age" IS NOT NULL AND TRY_CAST(CAST("oldest_credit_line_age" AS VARCHAR) AS DECIMAL(6,2)) IS NULL), false) OR coalesce(("oldest_account_age_months" IS NOT NULL AND TRY_CAST(CAST("oldest_account_age_months" AS VARCHAR) AS DECIMAL(6,2)) IS NULL), false) OR coalesce(("total_credit_limit" IS NOT NULL AND TRY_CAST(CAST("total_credit_limit" AS VARCHAR) AS DECIMAL(18,2)) IS NULL), false) OR coalesce(("num_delinquencies_2yrs" IS NOT NULL AND TRY_CAST(CAST("num_delinquencies_2yrs" AS VARCHAR) AS DECIMAL(6,2)) IS NULL), false) OR coalesce(("num_inquiries_6mo" < -2147483648 OR "num_inquiries_6mo" > 2147483647), false) OR coalesce(("recent_inquiry_count" < -2147483648 OR "recent_inquiry_count" > 2147483647), false) OR coalesce(("num_public_records" < -2147483648 OR "num_public_records" > 2147483647), false) OR coalesce(("num_collections" < -2147483648 OR "num_collections" > 2147483647), false) OR coalesce(("account_diversity_index" IS NOT NULL AND TRY_CAST(CAST("account_diversity_index" AS VARCHAR) AS DECIMAL(6,3)) IS NULL), false)) AS type_break
  FROM clean_credit_history c
),
credit_profile_rows AS (
  SELECT s.*, (s.customer_id IS NOT NULL AND (cs.since IS NULL OR cs.since > s.received_at)) AS is_orphan,
         CASE WHEN s.null_key THEN 'null_key' WHEN s.type_break THEN 'type' WHEN (s.customer_id IS NOT NULL AND (cs.since IS NULL OR cs.since > s.received_at)) THEN 'orphan' END AS invalid
  FROM credit_profile_staged s LEFT JOIN customer_since cs ON cs.customer_id = s.customer_id
),
credit_profile_versions AS (
  SELECT customer_id, received_at, count(*) AS n
  FROM (SELECT DISTINCT customer_id, credit_score, num_credit_accounts, oldest_credit_line_age_yrs, oldest_account_age_months, total_credit_limit_amt, num_delinquencies_2yrs, num_inquiries_6mo, recent_inquiry_count, num_public_records, num_collections, account_diversity_index, received_at FROM credit_profile_rows WHERE invalid IS NULL) v
  GROUP BY customer_id, received_at
),
credit_profile_verdicts AS (
  SELECT r.*, coalesce(r.invalid, CASE WHEN v.n > 1 THEN 'conflict' END) AS reason
  FROM credit_profile_rows r LEFT JOIN credit_profile_versions v USING (customer_id, received_at)
),
credit_profile_final AS (
  SELECT customer_id, credit_score, num_credit_accounts, oldest_credit_line_age_yrs, oldest_account_age_months, total_credit_limit_amt, num_delinquencies_2yrs, num_inquiries_6mo, recent_inquiry_count, num_public_records, num_collections, account_diversity_index FROM (
    SELECT DISTINCT customer_id, credit_score, num_credit_accounts, oldest_credit_line_age_yrs, oldest_account_age_months, total_credit_limit_amt, num_delinquencies_2yrs, num_inquiries_6mo, recent_inquiry_count, num_public_records, num_collections, account_diversity_index, received_at FROM credit_profile_verdicts WHERE reason IS NULL
  ) a QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY received_at DESC) = 1
),
geography_staged AS (
  SELECT CAST("id" AS BIGINT) AS customer_id, "state" AS state, TRY_CAST(regexp_replace("regional_unemployment_rate", '^\s+|\s+$', '', 'g') AS DECIMAL(5,2)) AS regional_unemployment_rate, TRY_CAST(regexp_replace("regional_median_income", '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)) AS regional_median_income_amt, TRY_CAST(regexp_replace("regional_median_rent", '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)) AS regional_median_rent_amt, TRY_CAST(regexp_replace("housing_price_index", '^\s+|\s+$', '', 'g') AS DECIMAL(8,2)) AS housing_price_index, TRY_CAST(regexp_replace("cost_of_living_index", '^\s+|\s+$', '', 'g') AS DECIMAL(8,2)) AS cost_of_living_index, TRY_CAST(regexp_replace("previous_zip_code", '^\s+|\s+$', '', 'g') AS INTEGER) AS previous_zip_code, received_at, r_id, r_state, r_regional_unemployment_rate, r_regional_median_income, r_regional_median_rent, r_housing_price_index, r_cost_of_living_index, r_previous_zip_code, r_received_at,
         ("id" IS NULL) AS null_key, (coalesce(false, false) OR coalesce((length("state") > 10), false) OR coalesce(("regional_unemployment_rate" IS NOT NULL AND (NOT regexp_full_match("regional_unemployment_rate", '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') OR TRY_CAST(regexp_replace("regional_unemployment_rate", '^\s+|\s+$', '', 'g') AS DECIMAL(5,2)) IS NULL)), false) OR coalesce(("regional_median_income" IS NOT NULL AND (NOT regexp_full_match("regional_median_income", '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') OR TRY_CAST(regexp_replace("regional_median_income", '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)) IS NULL)), false) OR coalesce(("regional_median_rent" IS NOT NULL AND (NOT regexp_full_match("regional_median_rent", '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') OR TRY_CAST(regexp_replace("regional_median_rent", '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)) IS NULL)), false) OR coalesce(("housing_price_index" IS NOT NULL AND (NOT regexp_full_match("housing_price_index", '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') OR TRY_CAST(regexp_replace("housing_price_index", '^\s+|\s+$', '', 'g') AS DECIMAL(8,2)) IS NULL)), false) OR coalesce(("cost_of_living_index" IS NOT NULL AND (NOT regexp_full_match("cost_of_living_index", '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') OR TRY_CAST(regexp_replace("cost_of_living_index", '^\s+|\s+$', '', 'g') AS DECIMAL(8,2)) IS NULL)), false) OR coalesce(("previous_zip_code" IS NOT NULL AND (NOT regexp_full_match("previous_zip_code", '\s*[+-]?[0-9]+\s*') OR TRY_CAST(regexp_replace("previous_zip_code", '^\s+|\s+$', '', 'g') AS INTEGER) IS NULL)), false)) AS type_break
  FROM clean_geographic_data c
),
geography_rows AS (
  SELECT s.*, (s.customer_id IS NOT NULL AND (cs.since IS NULL OR cs.since > s.received_at)) AS is_orphan,
         CASE WHEN s.null_key THEN 'null_key' WHEN s.type_break THEN 'type' WHEN (s.customer_id IS NOT NULL AND (cs.since IS NULL OR cs.since > s.received_at)) THEN 'orphan' END AS invalid
  FROM geography_staged s LEFT JOIN customer_since cs ON cs.customer_id = s.customer_id
),
geography_versions AS (
  SELECT customer_id, received_at, count(*) AS n
  FROM (SELECT DISTINCT customer_id, state, regional_unemployment_rate, regional_median_income_amt, regional_median_rent_amt, housing_price_index, cost_of_living_index, previous_zip_code, received_at FROM geography_rows WHERE invalid IS NULL) v
  GROUP BY customer_id, received_at
),
geography_verdicts AS (
  SELECT r.*, coalesce(r.invalid, CASE WHEN v.n > 1 THEN 'conflict' END) AS reason
  FROM geography_rows r LEFT JOIN geography_versions v USING (customer_id, received_at)
),
geography_final AS (
  SELECT customer_id, state, regional_unemployment_rate, regional_median_income_amt, regional_median_rent_amt, housing_price_index, cost_of_living_index, previous_zip_code FROM (
    SELECT DISTINCT customer_id, state, regional_unemployment_rate, regional_median_income_amt, regional_median_rent_amt, housing_price_index, cost_of_living_index, previous_zip_code, received_at FROM geography_verdicts WHERE reason IS NULL
  ) a QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY received_at DESC) = 1
),
mart AS (
  SELECT a.customer_id, a.application_id, application_hour, application_dow, account_open_year, preferred_contact_method, referral_code, account_status_code, random_noise_1, login_sessions_count, customer_service_calls_count, has_mobile_app_flag, paperless_billing_flag, age, annual_income_amt, employment_length_yrs, employment_type, education_level, marital_status, dependents_count, monthly_income_amt, existing_monthly_debt_amt, loan_monthly_payment_amt, debt_to_income_ratio, debt_service_ratio, payment_to_income_ratio, credit_utilization_ratio, revolving_balance_amt, credit_usage_amt, available_credit_amt, total_monthly_debt_payment_amt, annual_debt_payment_amt, loan_to_annual_income_ratio, total_debt_amt, monthly_free_cash_flow_amt, loan_type, loan_amount_amt, loan_term_months, interest_rate_pct, loan_purpose, loan_to_value_ratio, origination_channel, loan_officer_id, marketing_campaign_code, credit_score, num_credit_accounts, oldest_credit_line_age_yrs, oldest_account_age_months, total_credit_limit_amt, num_delinquencies_2yrs, num_inquiries_6mo, recent_inquiry_count, num_public_records, num_collections, account_diversity_index, state, regional_unemployment_rate, regional_median_income_amt, regional_median_rent_amt, housing_price_index, cost_of_living_index, previous_zip_code, CAST(a.default_flag AS INTEGER) AS target_default_flag
  FROM application_final a JOIN customer_final USING (customer_id)
  LEFT JOIN financial_profile_final USING (customer_id) LEFT JOIN loan_final USING (customer_id)
  LEFT JOIN credit_profile_final USING (customer_id) LEFT JOIN geography_final USING (customer_id)
)
