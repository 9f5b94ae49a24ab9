-- Each entrant row paired with each of its final undergraduate grades.
-- Builds on: entrant_rows, final_grades
SELECT person_uid, id AS puid, profile_academic_period, id || profile_academic_period AS pk1,
       gpa AS first_term_term_gpa,
       (gpa <= 2)::INT AS probation_ind,
       ((gpa < 2.25) IS TRUE)::INT AS gpa_225_ind,
       ((gpa < 2.5) IS TRUE)::INT AS gpa_25_ind,
       ((gpa < 2.75) IS TRUE)::INT AS gpa_275_ind,
       ((gpa < 3) IS TRUE)::INT AS gpa_3_ind,
       ((gpa < 3.25) IS TRUE)::INT AS gpa_325_ind,
       ((gpa < 3.5) IS TRUE)::INT AS gpa_35_ind,
       ((gpa < 3.75) IS TRUE)::INT AS gpa_375_ind,
       ((gpa < 4) IS TRUE)::INT AS gpa_4_ind
FROM entrant_rows JOIN final_grades USING (person_uid, profile_academic_period)
WHERE academic_study_value = 'UG'
