-- Final state of staging table customer.
SELECT * FROM customer_final
