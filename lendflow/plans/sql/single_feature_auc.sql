-- Exact ROC AUC of each numeric feature used alone as a default score.
SELECT 'application_hour' AS feature, sum(pos + neg) AS rows, sum(pos) AS positives, CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc FROM (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM (SELECT application_hour AS v, sum(target_default_flag) AS pos, count(*) - sum(target_default_flag) AS neg FROM mart WHERE application_hour IS NOT NULL GROUP BY 1) g) r
UNION ALL
SELECT 'application_dow' AS feature, sum(pos + neg) AS rows, sum(pos) AS positives, CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc FROM (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM (SELECT application_dow AS v, sum(target_default_flag) AS pos, count(*) - sum(target_default_flag) AS neg FROM mart WHERE application_dow IS NOT NULL GROUP BY 1) g) r
UNION ALL
SELECT 'account_open_year' AS feature, sum(pos + neg) AS rows, sum(pos) AS positives, CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc FROM (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM (SELECT account_open_year AS v, sum(target_default_flag) AS pos, count(*) - sum(target_default_flag) AS neg FROM mart WHERE account_open_year IS NOT NULL GROUP BY 1) g) r
UNION ALL
SELECT 'random_noise_1' AS feature, sum(pos + neg) AS rows, sum(pos) AS positives, CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc FROM (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM (SELECT random_noise_1 AS v, sum(target_default_flag) AS pos, count(*) - sum(target_default_flag) AS neg FROM mart WHERE random_noise_1 IS NOT NULL GROUP BY 1) g) r
UNION ALL
SELECT 'login_sessions_count' AS feature, sum(pos + neg) AS rows, sum(pos) AS positives, CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc FROM (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM (SELECT login_sessions_count AS v, sum(target_default_flag) AS pos, count(*) - sum(target_default_flag) AS neg FROM mart WHERE login_sessions_count IS NOT NULL GROUP BY 1) g) r
UNION ALL
SELECT 'customer_service_calls_count' AS feature, sum(pos + neg) AS rows, sum(pos) AS positives, CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc FROM (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM (SELECT customer_service_calls_count AS v, sum(target_default_flag) AS pos, count(*) - sum(target_default_flag) AS neg FROM mart WHERE customer_service_calls_count IS NOT NULL GROUP BY 1) g) r
UNION ALL
SELECT 'has_mobile_app_flag' AS feature, sum(pos + neg) AS rows, sum(pos) AS positives, CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc FROM (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM (SELECT CAST(has_mobile_app_flag AS INTEGER) AS v, sum(target_default_flag) AS pos, count(*) - sum(target_default_flag) AS neg FROM mart WHERE has_mobile_app_flag IS NOT NULL GROUP BY 1) g) r
UNION ALL
SELECT 'paperless_billing_flag' AS feature, sum(pos + neg) AS rows, sum(pos) AS positives, CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc FROM (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM (SELECT CAST(paperless_billing_flag AS INTEGER) AS v, sum(target_default_flag) AS pos, count(*) - sum(target_default_flag) AS neg FROM mart WHERE paperless_billing_flag IS NOT NULL GROUP BY 1) g) r
UNION ALL
SELECT 'age' AS feature, sum(pos + neg) AS rows, sum(pos) AS positives, CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc FROM (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM (SELECT age AS v, sum(target_default_flag) AS pos, count(*) - sum(target_default_flag) AS neg FROM mart WHERE age IS NOT NULL GROUP BY 1) g) r
UNION ALL
SELECT 'annual_income_amt' AS feature, sum(pos + neg) AS rows, sum(pos) AS positives, CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc FROM (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM (SELECT annual_income_amt AS v, sum(target_default_flag) AS pos, count(*) - sum(target_default_flag) AS neg FROM mart WHERE annual_income_amt IS NOT NULL GROUP BY 1) g) r
UNION ALL
SELECT 'employment_length_yrs' AS feature, sum(pos + neg) AS rows, sum(pos) AS positives, CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc FROM (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM (SELECT employment_length_yrs AS v, sum(target_default_flag) AS pos, count(*) - sum(target_default_flag) AS neg FROM mart WHERE employment_length_yrs IS NOT NULL GROUP BY 1) g) r
UNION ALL
SELECT 'dependents_count' AS feature, sum(pos + neg) AS rows, sum(pos) AS positives, CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc FROM (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM (SELECT dependents_count AS v, sum(target_default_flag) AS pos, count(*) - sum(target_default_flag) AS neg FROM mart WHERE dependents_count IS NOT NULL GROUP BY 1) g) r
UNION ALL
SELECT 'monthly_income_amt' AS feature, sum(pos + neg) AS rows, sum(pos) AS positives, CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc FROM (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM (SELECT monthly_income_amt AS v, sum(target_default_flag) AS pos, count(*) - sum(target_default_flag) AS neg FROM mart WHERE monthly_income_amt IS NOT NULL GROUP BY 1) g) r
UNION ALL
SELECT 'existing_monthly_debt_amt' AS feature, sum(pos + neg) AS rows, sum(pos) AS positives, CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc FROM (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM (SELECT existing_monthly_debt_amt AS v, sum(target_default_flag) AS pos, count(*) - sum(target_default_flag) AS neg FROM mart WHERE existing_monthly_debt_amt IS NOT NULL GROUP BY 1) g) r
UNION ALL
SELECT 'loan_monthly_payment_amt' AS feature, sum(pos + neg) AS rows, sum(pos) AS positives, CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc FROM (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM (SELECT loan_monthly_payment_amt AS v, sum(target_default_flag) AS pos, count(*) - sum(target_default_flag) AS neg FROM mart WHERE loan_monthly_payment_amt IS NOT NULL GROUP BY 1) g) r
UNION ALL
SELECT 'debt_to_income_ratio' AS feature, sum(pos + neg) AS rows, sum(pos) AS positives, CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc FROM (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM (SELECT debt_to_income_ratio AS v, sum(target_default_flag) AS pos, count(*) - sum(target_default_flag) AS neg FROM mart WHERE debt_to_income_ratio IS NOT NULL GROUP BY 1) g) r
UNION ALL
SELECT 'debt_service_ratio' AS feature, sum(pos + neg) AS rows, sum(pos) AS positives, CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc FROM (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM (SELECT debt_service_ratio AS v, sum(target_default_flag) AS pos, count(*) - sum(target_default_flag) AS neg FROM mart WHERE debt_service_ratio IS NOT NULL GROUP BY 1) g) r
UNION ALL
SELECT 'payment_to_income_ratio' AS feature, sum(pos + neg) AS rows, sum(pos) AS positives, CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc FROM (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM (SELECT payment_to_income_ratio AS v, sum(target_default_flag) AS pos, count(*) - sum(target_default_flag) AS neg FROM mart WHERE payment_to_income_ratio IS NOT NULL GROUP BY 1) g) r
UNION ALL
SELECT 'credit_utilization_ratio' AS feature, sum(pos + neg) AS rows, sum(pos) AS positives, CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc FROM (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM (SELECT credit_utilization_ratio AS v, sum(target_default_flag) AS pos, count(*) - sum(target_default_flag) AS neg FROM mart WHERE credit_utilization_ratio IS NOT NULL GROUP BY 1) g) r
UNION ALL
SELECT 'revolving_balance_amt' AS feature, sum(pos + neg) AS rows, sum(pos) AS positives, CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc FROM (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM (SELECT revolving_balance_amt AS v, sum(target_default_flag) AS pos, count(*) - sum(target_default_flag) AS neg FROM mart WHERE revolving_balance_amt IS NOT NULL GROUP BY 1) g) r
UNION ALL
SELECT 'credit_usage_amt' AS feature, sum(pos + neg) AS rows, sum(pos) AS positives, CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc FROM (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM (SELECT credit_usage_amt AS v, sum(target_default_flag) AS pos, count(*) - sum(target_default_flag) AS neg FROM mart WHERE credit_usage_amt IS NOT NULL GROUP BY 1) g) r
UNION ALL
SELECT 'available_credit_amt' AS feature, sum(pos + neg) AS rows, sum(pos) AS positives, CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc FROM (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM (SELECT available_credit_amt AS v, sum(target_default_flag) AS pos, count(*) - sum(target_default_flag) AS neg FROM mart WHERE available_credit_amt IS NOT NULL GROUP BY 1) g) r
UNION ALL
SELECT 'total_monthly_debt_payment_amt' AS feature, sum(pos + neg) AS rows, sum(pos) AS positives, CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc FROM (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM (SELECT total_monthly_debt_payment_amt AS v, sum(target_default_flag) AS pos, count(*) - sum(target_default_flag) AS neg FROM mart WHERE total_monthly_debt_payment_amt IS NOT NULL GROUP BY 1) g) r
UNION ALL
SELECT 'annual_debt_payment_amt' AS feature, sum(pos + neg) AS rows, sum(pos) AS positives, CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc FROM (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM (SELECT annual_debt_payment_amt AS v, sum(target_default_flag) AS pos, count(*) - sum(target_default_flag) AS neg FROM mart WHERE annual_debt_payment_amt IS NOT NULL GROUP BY 1) g) r
UNION ALL
SELECT 'loan_to_annual_income_ratio' AS feature, sum(pos + neg) AS rows, sum(pos) AS positives, CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc FROM (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM (SELECT loan_to_annual_income_ratio AS v, sum(target_default_flag) AS pos, count(*) - sum(target_default_flag) AS neg FROM mart WHERE loan_to_annual_income_ratio IS NOT NULL GROUP BY 1) g) r
UNION ALL
SELECT 'total_debt_amt' AS feature, sum(pos + neg) AS rows, sum(pos) AS positives, CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc FROM (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM (SELECT total_debt_amt AS v, sum(target_default_flag) AS pos, count(*) - sum(target_default_flag) AS neg FROM mart WHERE total_debt_amt IS NOT NULL GROUP BY 1) g) r
UNION ALL
SELECT 'monthly_free_cash_flow_amt' AS feature, sum(pos + neg) AS rows, sum(pos) AS positives, CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc FROM (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM (SELECT monthly_free_cash_flow_amt AS v, sum(target_default_flag) AS pos, count(*) - sum(target_default_flag) AS neg FROM mart WHERE monthly_free_cash_flow_amt IS NOT NULL GROUP BY 1) g) r
UNION ALL
SELECT 'loan_amount_amt' AS feature, sum(pos + neg) AS rows, sum(pos) AS positives, CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc FROM (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM (SELECT loan_amount_amt AS v, sum(target_default_flag) AS pos, count(*) - sum(target_default_flag) AS neg FROM mart WHERE loan_amount_amt IS NOT NULL GROUP BY 1) g) r
UNION ALL
SELECT 'loan_term_months' AS feature, sum(pos + neg) AS rows, sum(pos) AS positives, CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc FROM (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM (SELECT loan_term_months AS v, sum(target_default_flag) AS pos, count(*) - sum(target_default_flag) AS neg FROM mart WHERE loan_term_months IS NOT NULL GROUP BY 1) g) r
UNION ALL
SELECT 'interest_rate_pct' AS feature, sum(pos + neg) AS rows, sum(pos) AS positives, CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc FROM (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM (SELECT interest_rate_pct AS v, sum(target_default_flag) AS pos, count(*) - sum(target_default_flag) AS neg FROM mart WHERE interest_rate_pct IS NOT NULL GROUP BY 1) g) r
UNION ALL
SELECT 'loan_to_value_ratio' AS feature, sum(pos + neg) AS rows, sum(pos) AS positives, CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc FROM (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM (SELECT loan_to_value_ratio AS v, sum(target_default_flag) AS pos, count(*) - sum(target_default_flag) AS neg FROM mart WHERE loan_to_value_ratio IS NOT NULL GROUP BY 1) g) r
UNION ALL
SELECT 'loan_officer_id' AS feature, sum(pos + neg) AS rows, sum(pos) AS positives, CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc FROM (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM (SELECT loan_officer_id AS v, sum(target_default_flag) AS pos, count(*) - sum(target_default_flag) AS neg FROM mart WHERE loan_officer_id IS NOT NULL GROUP BY 1) g) r
UNION ALL
SELECT 'credit_score' AS feature, sum(pos + neg) AS rows, sum(pos) AS positives, CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc FROM (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM (SELECT credit_score AS v, sum(target_default_flag) AS pos, count(*) - sum(target_default_flag) AS neg FROM mart WHERE credit_score IS NOT NULL GROUP BY 1) g) r
UNION ALL
SELECT 'num_credit_accounts' AS feature, sum(pos + neg) AS rows, sum(pos) AS positives, CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc FROM (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM (SELECT num_credit_accounts AS v, sum(target_default_flag) AS pos, count(*) - sum(target_default_flag) AS neg FROM mart WHERE num_credit_accounts IS NOT NULL GROUP BY 1) g) r
UNION ALL
SELECT 'oldest_credit_line_age_yrs' AS feature, sum(pos + neg) AS rows, sum(pos) AS positives, CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc FROM (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM (SELECT oldest_credit_line_age_yrs AS v, sum(target_default_flag) AS pos, count(*) - sum(target_default_flag) AS neg FROM mart WHERE oldest_credit_line_age_yrs IS NOT NULL GROUP BY 1) g) r
UNION ALL
SELECT 'oldest_account_age_months' AS feature, sum(pos + neg) AS rows, sum(pos) AS positives, CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc FROM (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM (SELECT oldest_account_age_months AS v, sum(target_default_flag) AS pos, count(*) - sum(target_default_flag) AS neg FROM mart WHERE oldest_account_age_months IS NOT NULL GROUP BY 1) g) r
UNION ALL
SELECT 'total_credit_limit_amt' AS feature, sum(pos + neg) AS rows, sum(pos) AS positives, CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc FROM (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM (SELECT total_credit_limit_amt AS v, sum(target_default_flag) AS pos, count(*) - sum(target_default_flag) AS neg FROM mart WHERE total_credit_limit_amt IS NOT NULL GROUP BY 1) g) r
UNION ALL
SELECT 'num_delinquencies_2yrs' AS feature, sum(pos + neg) AS rows, sum(pos) AS positives, CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc FROM (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM (SELECT num_delinquencies_2yrs AS v, sum(target_default_flag) AS pos, count(*) - sum(target_default_flag) AS neg FROM mart WHERE num_delinquencies_2yrs IS NOT NULL GROUP BY 1) g) r
UNION ALL
SELECT 'num_inquiries_6mo' AS feature, sum(pos + neg) AS rows, sum(pos) AS positives, CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc FROM (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM (SELECT num_inquiries_6mo AS v, sum(target_default_flag) AS pos, count(*) - sum(target_default_flag) AS neg FROM mart WHERE num_inquiries_6mo IS NOT NULL GROUP BY 1) g) r
UNION ALL
SELECT 'recent_inquiry_count' AS feature, sum(pos + neg) AS rows, sum(pos) AS positives, CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc FROM (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM (SELECT recent_inquiry_count AS v, sum(target_default_flag) AS pos, count(*) - sum(target_default_flag) AS neg FROM mart WHERE recent_inquiry_count IS NOT NULL GROUP BY 1) g) r
UNION ALL
SELECT 'num_public_records' AS feature, sum(pos + neg) AS rows, sum(pos) AS positives, CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc FROM (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM (SELECT num_public_records AS v, sum(target_default_flag) AS pos, count(*) - sum(target_default_flag) AS neg FROM mart WHERE num_public_records IS NOT NULL GROUP BY 1) g) r
UNION ALL
SELECT 'num_collections' AS feature, sum(pos + neg) AS rows, sum(pos) AS positives, CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc FROM (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM (SELECT num_collections AS v, sum(target_default_flag) AS pos, count(*) - sum(target_default_flag) AS neg FROM mart WHERE num_collections IS NOT NULL GROUP BY 1) g) r
UNION ALL
SELECT 'account_diversity_index' AS feature, sum(pos + neg) AS rows, sum(pos) AS positives, CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc FROM (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM (SELECT account_diversity_index AS v, sum(target_default_flag) AS pos, count(*) - sum(target_default_flag) AS neg FROM mart WHERE account_diversity_index IS NOT NULL GROUP BY 1) g) r
UNION ALL
SELECT 'regional_unemployment_rate' AS feature, sum(pos + neg) AS rows, sum(pos) AS positives, CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc FROM (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM (SELECT regional_unemployment_rate AS v, sum(target_default_flag) AS pos, count(*) - sum(target_default_flag) AS neg FROM mart WHERE regional_unemployment_rate IS NOT NULL GROUP BY 1) g) r
UNION ALL
SELECT 'regional_median_income_amt' AS feature, sum(pos + neg) AS rows, sum(pos) AS positives, CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc FROM (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM (SELECT regional_median_income_amt AS v, sum(target_default_flag) AS pos, count(*) - sum(target_default_flag) AS neg FROM mart WHERE regional_median_income_amt IS NOT NULL GROUP BY 1) g) r
UNION ALL
SELECT 'regional_median_rent_amt' AS feature, sum(pos + neg) AS rows, sum(pos) AS positives, CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc FROM (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM (SELECT regional_median_rent_amt AS v, sum(target_default_flag) AS pos, count(*) - sum(target_default_flag) AS neg FROM mart WHERE regional_median_rent_amt IS NOT NULL GROUP BY 1) g) r
UNION ALL
SELECT 'housing_price_index' AS feature, sum(pos + neg) AS rows, sum(pos) AS positives, CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc FROM (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM (SELECT housing_price_index AS v, sum(target_default_flag) AS pos, count(*) - sum(target_default_flag) AS neg FROM mart WHERE housing_price_index IS NOT NULL GROUP BY 1) g) r
UNION ALL
SELECT 'cost_of_living_index' AS feature, sum(pos + neg) AS rows, sum(pos) AS positives, CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc FROM (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM (SELECT cost_of_living_index AS v, sum(target_default_flag) AS pos, count(*) - sum(target_default_flag) AS neg FROM mart WHERE cost_of_living_index IS NOT NULL GROUP BY 1) g) r
UNION ALL
SELECT 'previous_zip_code' AS feature, sum(pos + neg) AS rows, sum(pos) AS positives, CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc FROM (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM (SELECT previous_zip_code AS v, sum(target_default_flag) AS pos, count(*) - sum(target_default_flag) AS neg FROM mart WHERE previous_zip_code IS NOT NULL GROUP BY 1) g) r
