-- Per large school, the means of its students' school GPAs and first-term GPAs.
-- Builds on: cohort_school, final_grades
SELECT institution, count(*) AS students, sum(hs_gpa)::DOUBLE / count(hs_gpa) AS mean_hs_gpa,
       avg(first_term) AS mean_first_term_gpa, mean_hs_gpa - mean_first_term_gpa AS mean_gap
FROM (
    SELECT person_uid, institution, hs_gpa, sum(gpa)::DOUBLE / count(gpa) AS first_term
    FROM cohort_school JOIN final_grades USING (person_uid, profile_academic_period)
    WHERE hs_gpa BETWEEN 0 AND 5 AND gpa IS NOT NULL
    GROUP BY ALL
)
GROUP BY institution
HAVING students > 25
