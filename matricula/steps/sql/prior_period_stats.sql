-- Per study level and period, the distinct students and mean final GPA of earlier periods.
-- Builds on: final_grades
SELECT m.*, count(DISTINCT person_uid) AS prior_entities, count(gpa) AS prior_values,
       sum(gpa)::DOUBLE / count(gpa) AS prior_mean
FROM (SELECT DISTINCT academic_study_value, academic_period FROM final_grades) m
LEFT JOIN final_grades e
  ON e.academic_study_value = m.academic_study_value AND e.academic_period < m.academic_period
WHERE m.academic_study_value IS NOT NULL AND m.academic_period IS NOT NULL
GROUP BY ALL
