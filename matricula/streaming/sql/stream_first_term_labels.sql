-- The stream ends with the batch job's table.
-- Builds on: first_term_labels
SELECT * FROM first_term_labels
