-- The courses and periods whose earlier grades come from enough students to be trusted.
-- Builds on: course_prior_stats
SELECT * RENAME (prior_students AS prior_entities, prior_grades AS prior_values)
FROM course_prior_stats
WHERE prior_students > 25
