-- The labels with their person's features.
-- Builds on: first_term_labels, student_features
SELECT * FROM first_term_labels LEFT JOIN student_features USING (person_uid)
