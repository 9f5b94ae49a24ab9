-- The tracked tables, their verdicts and the sizes of those rebuilt.
-- Builds on: stale_by_age, stale_by_period, first_term_labels
-- Builds on: hierarchical_prior_mean, core_gpa, demographic_indicators
WITH tracked (table_name, rule, table_rows) AS (
    SELECT 'dep_var', 'age', count(*) FROM first_term_labels
    UNION ALL SELECT 'hs_inst_gpa', 'age', count(*) FROM hierarchical_prior_mean
    UNION ALL SELECT 'hs_core_gpa', 'age', count(*) FROM core_gpa
    UNION ALL SELECT 'personal_details', 'period', count(*) FROM demographic_indicators
), verdicts AS (
    SELECT *, 'age' AS rule FROM stale_by_age
    UNION ALL BY NAME SELECT *, 'period' AS rule FROM stale_by_period
)
SELECT 'features.' || table_name AS qualified_name, rule, last_build_date,
       is_stale IS TRUE AS rebuilt, CASE WHEN is_stale THEN table_rows END AS rows_written
FROM tracked LEFT JOIN (FROM verdicts WHERE schema_name = 'features') USING (table_name, rule)
