-- Graded label rows by entry year and band of core GPA.
-- Builds on: first_term_labels, core_gpa
SELECT profile_academic_period[1:4] AS entry_year,
       CASE WHEN hs_core_gpa > 5 THEN 'other_scale' WHEN hs_core_gpa >= 4 THEN '4_to_5'
            WHEN hs_core_gpa >= 3.5 THEN '3.5_to_4' WHEN hs_core_gpa >= 3 THEN '3_to_3.5'
            WHEN hs_core_gpa >= 2.5 THEN '2.5_to_3' WHEN hs_core_gpa < 2.5 THEN 'below_2.5'
            ELSE 'missing' END AS band,
       count(*) AS label_rows,
       sum(first_term_term_gpa)::DOUBLE / count(first_term_term_gpa) AS mean_gpa,
       median(first_term_term_gpa::DOUBLE) AS median_gpa, avg(probation_ind) AS probation_rate
FROM first_term_labels LEFT JOIN core_gpa USING (person_uid)
WHERE first_term_term_gpa IS NOT NULL
GROUP BY ALL
