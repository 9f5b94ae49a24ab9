-- The unrounded mean final GPA of each period.
-- Builds on: final_grades
SELECT academic_period, sum(gpa)::DOUBLE / count(gpa) AS mean_gpa FROM final_grades GROUP BY ALL
