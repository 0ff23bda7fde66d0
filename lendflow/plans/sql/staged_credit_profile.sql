-- Final state of staging table credit_profile.
SELECT * FROM credit_profile_final
