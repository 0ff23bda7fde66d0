-- Final state of staging table geography.
SELECT * FROM geography_final
