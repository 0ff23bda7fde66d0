-- Rows, columns, classes and positives of the labelled mart, and feature counts by role.
SELECT count(*) AS rows, 63 AS columns, count(DISTINCT target_default_flag) AS classes, count(*) FILTER (WHERE target_default_flag = 1) AS positives, 49 AS numeric_features, 11 AS categorical_features FROM mart WHERE target_default_flag IS NOT NULL
