-- Applications, defaults and default rate per customer, with loan type and state.
SELECT customer_id, count(*) AS applications, count(*) FILTER (WHERE target_default_flag = 1) AS defaults, count(*) FILTER (WHERE target_default_flag = 1) / count(*) AS default_rate, max(loan_type) AS loan_type, max(state) AS state FROM mart GROUP BY customer_id
