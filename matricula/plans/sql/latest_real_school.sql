-- Each person's latest record of a real high school, an undated one counting as latest.
-- Builds on: high_school_rows, gpa_readings
SELECT DISTINCT ON (person_uid) person_uid, institution, secondary_school_grad_date,
       gpa_value AS hs_gpa
FROM high_school_rows LEFT JOIN gpa_readings ON school_gpa = gpa_text
WHERE institution NOT IN ('UNKHSC', 'UNKHS1', 'UNKHS2', 'UNKHS3')
ORDER BY secondary_school_grad_date DESC NULLS FIRST, institution DESC, gpa_value DESC NULLS LAST
