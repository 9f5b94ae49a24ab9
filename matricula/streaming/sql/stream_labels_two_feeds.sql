-- Each distinct entrant with their latest final undergraduate grade.
-- Builds on: entrant_rows, final_grades
SELECT person_uid, profile_academic_period, count(academic_period) AS grade_rows,
       first(gpa ORDER BY posted_at DESC NULLS LAST, gpa DESC NULLS LAST) AS current_gpa,
       (current_gpa <= 2)::INT AS probation_ind
FROM (SELECT DISTINCT * FROM entrant_rows)
LEFT JOIN (FROM final_grades WHERE academic_study_value = 'UG')
  USING (person_uid, profile_academic_period)
GROUP BY person_uid, profile_academic_period
