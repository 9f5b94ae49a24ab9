-- The history of the main campus.
-- Builds on: campus_histories
SELECT * EXCLUDE (campus) FROM campus_histories WHERE campus = 'PWL'
