-- The labels with the school context features, published under the day's name.
-- Builds on: first_term_labels, school_context
SELECT * FROM first_term_labels LEFT JOIN school_context USING (person_uid)
