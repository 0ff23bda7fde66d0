-- Applications, defaults and default rate for every value of every text feature.
SELECT 'preferred_contact_method' AS feature, preferred_contact_method AS value, count(*) AS applications, count(*) FILTER (WHERE target_default_flag = 1) AS defaults, count(*) FILTER (WHERE target_default_flag = 1) / count(*) AS default_rate FROM mart GROUP BY preferred_contact_method
UNION ALL
SELECT 'referral_code' AS feature, referral_code AS value, count(*) AS applications, count(*) FILTER (WHERE target_default_flag = 1) AS defaults, count(*) FILTER (WHERE target_default_flag = 1) / count(*) AS default_rate FROM mart GROUP BY referral_code
UNION ALL
SELECT 'account_status_code' AS feature, account_status_code AS value, count(*) AS applications, count(*) FILTER (WHERE target_default_flag = 1) AS defaults, count(*) FILTER (WHERE target_default_flag = 1) / count(*) AS default_rate FROM mart GROUP BY account_status_code
UNION ALL
SELECT 'employment_type' AS feature, employment_type AS value, count(*) AS applications, count(*) FILTER (WHERE target_default_flag = 1) AS defaults, count(*) FILTER (WHERE target_default_flag = 1) / count(*) AS default_rate FROM mart GROUP BY employment_type
UNION ALL
SELECT 'education_level' AS feature, education_level AS value, count(*) AS applications, count(*) FILTER (WHERE target_default_flag = 1) AS defaults, count(*) FILTER (WHERE target_default_flag = 1) / count(*) AS default_rate FROM mart GROUP BY education_level
UNION ALL
SELECT 'marital_status' AS feature, marital_status AS value, count(*) AS applications, count(*) FILTER (WHERE target_default_flag = 1) AS defaults, count(*) FILTER (WHERE target_default_flag = 1) / count(*) AS default_rate FROM mart GROUP BY marital_status
UNION ALL
SELECT 'loan_type' AS feature, loan_type AS value, count(*) AS applications, count(*) FILTER (WHERE target_default_flag = 1) AS defaults, count(*) FILTER (WHERE target_default_flag = 1) / count(*) AS default_rate FROM mart GROUP BY loan_type
UNION ALL
SELECT 'loan_purpose' AS feature, loan_purpose AS value, count(*) AS applications, count(*) FILTER (WHERE target_default_flag = 1) AS defaults, count(*) FILTER (WHERE target_default_flag = 1) / count(*) AS default_rate FROM mart GROUP BY loan_purpose
UNION ALL
SELECT 'origination_channel' AS feature, origination_channel AS value, count(*) AS applications, count(*) FILTER (WHERE target_default_flag = 1) AS defaults, count(*) FILTER (WHERE target_default_flag = 1) / count(*) AS default_rate FROM mart GROUP BY origination_channel
UNION ALL
SELECT 'marketing_campaign_code' AS feature, marketing_campaign_code AS value, count(*) AS applications, count(*) FILTER (WHERE target_default_flag = 1) AS defaults, count(*) FILTER (WHERE target_default_flag = 1) / count(*) AS default_rate FROM mart GROUP BY marketing_campaign_code
UNION ALL
SELECT 'state' AS feature, state AS value, count(*) AS applications, count(*) FILTER (WHERE target_default_flag = 1) AS defaults, count(*) FILTER (WHERE target_default_flag = 1) / count(*) AS default_rate FROM mart GROUP BY state
