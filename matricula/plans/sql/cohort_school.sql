-- The history cohort of the main campus.
-- Builds on: campus_cohorts
SELECT * EXCLUDE (campus) FROM campus_cohorts WHERE campus = 'PWL'
