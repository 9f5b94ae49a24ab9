-- The training table with the school context features.
-- Builds on: training_table, school_context
SELECT * FROM training_table LEFT JOIN school_context USING (person_uid)
