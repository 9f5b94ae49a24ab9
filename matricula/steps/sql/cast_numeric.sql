-- Every hand-typed school GPA beside its exact value, which is null if it is unreadable.
-- Builds on: gpa_readings
SELECT person_uid, school_gpa, gpa_value AS hs_gpa
FROM previous_education LEFT JOIN gpa_readings ON school_gpa = gpa_text
