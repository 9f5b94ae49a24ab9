-- Each distinct GPA text per table, with its value and number of rows.
-- Builds on: gpa_readings
SELECT source_table, gpa_text, gpa_value, count(*) AS row_count
FROM (
    SELECT 'previous_education' AS source_table, school_gpa AS gpa_text FROM previous_education
    UNION ALL SELECT 'secondary_school_subject', gpa FROM secondary_school_subject
) JOIN gpa_readings USING (gpa_text)
GROUP BY ALL
