-- Transcript rows with their GPA as a number.
-- Builds on: gpa_readings
SELECT person_uid, institution, subject, gpa_value
FROM secondary_school_subject LEFT JOIN gpa_readings ON gpa = gpa_text
