-- One row per training row and numeric feature, and an empty one without a period per feature.
-- Builds on: training_table
SELECT *
FROM (
    SELECT profile_academic_period, first_term_term_gpa, probation_ind,
           COLUMNS('^(citizenship|gender|race|hs|num)_')::DOUBLE
    FROM (FROM training_table UNION ALL BY NAME SELECT NULL AS person_uid)
) UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS('^(citizenship|gender|race|hs|num)_')))
