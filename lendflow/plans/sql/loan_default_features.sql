-- One labelled feature row per loan application.
SELECT * FROM mart
