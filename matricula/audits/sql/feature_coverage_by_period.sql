-- Missing values, range and mean per period and feature.
-- Builds on: feature_values
SELECT profile_academic_period, feature, count(*) AS row_count, count(*) - count(x) AS null_count,
       min(x) AS min_value, avg(x) AS mean_value, max(x) AS max_value
FROM feature_values
WHERE profile_academic_period IS NOT NULL
GROUP BY ALL
