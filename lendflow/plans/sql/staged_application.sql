-- Final state of staging table application.
SELECT * FROM application_final
