-- Registrations with a table keyed by person and one keyed by period, each joined by schema.
-- Builds on: school_context
SELECT * EXCLUDE (registered_on, grade_points)
FROM course_base
LEFT JOIN school_context USING (person_uid)
LEFT JOIN academic_calendar USING (academic_period)
