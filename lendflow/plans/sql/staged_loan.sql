-- Final state of staging table loan.
SELECT * FROM loan_final
