-- Child-feed customer keys with rows delivered before the customer existed.
SELECT 'application' AS table_name, customer_id, count(*) AS orphan_rows, customer_id IN (SELECT customer_id FROM customer_final) AS ever_present FROM application_rows WHERE is_orphan GROUP BY customer_id
UNION ALL
SELECT 'financial_profile' AS table_name, customer_id, count(*) AS orphan_rows, customer_id IN (SELECT customer_id FROM customer_final) AS ever_present FROM financial_profile_rows WHERE is_orphan GROUP BY customer_id
UNION ALL
SELECT 'loan' AS table_name, customer_id, count(*) AS orphan_rows, customer_id IN (SELECT customer_id FROM customer_final) AS ever_present FROM loan_rows WHERE is_orphan GROUP BY customer_id
UNION ALL
SELECT 'credit_profile' AS table_name, customer_id, count(*) AS orphan_rows, customer_id IN (SELECT customer_id FROM customer_final) AS ever_present FROM credit_profile_rows WHERE is_orphan GROUP BY customer_id
UNION ALL
SELECT 'geography' AS table_name, customer_id, count(*) AS orphan_rows, customer_id IN (SELECT customer_id FROM customer_final) AS ever_present FROM geography_rows WHERE is_orphan GROUP BY customer_id
