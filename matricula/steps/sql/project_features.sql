-- The columns of the school context table that a model may see.
-- Builds on: school_context
SELECT * EXCLUDE (person_uid) FROM school_context
