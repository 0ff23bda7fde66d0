-- Final state of staging table financial_profile.
SELECT * FROM financial_profile_final
