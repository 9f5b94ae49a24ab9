-- Every registration with a summary of its course's registrations in earlier periods.
-- Builds on: course_prior_stats
SELECT course_identification, academic_period, person_uid, prior_students AS prior_entities,
       prior_grades AS prior_values, prior_mean
FROM course_base LEFT JOIN course_prior_stats USING (course_identification, academic_period)
