-- The cube of graded label rows over their persons' attributes, without small groups.
-- Builds on: first_term_labels
WITH attributes AS (
    SELECT person_uid,
           CASE count(DISTINCT COLUMNS(* EXCLUDE (person_uid)))
                WHEN 0 THEN '(none)' WHEN 1 THEN max(COLUMNS(* EXCLUDE (person_uid)))
                ELSE '(several)' END AS '\0'
    FROM (SELECT person_uid FROM first_term_labels) LEFT JOIN person_detail_pu USING (person_uid)
    GROUP BY person_uid
)
SELECT coalesce(a.citizenship_ind, '(all)') AS citizenship_ind,
       coalesce(a.gender, '(all)') AS gender,
       coalesce(a.reporting_ethnicity_code, '(all)') AS reporting_ethnicity_code,
       count(DISTINCT person_uid) AS persons, count(*) AS label_rows,
       sum(first_term_term_gpa)::DOUBLE / count(first_term_term_gpa) AS mean_gpa,
       avg(probation_ind) AS probation_rate
FROM first_term_labels JOIN attributes a USING (person_uid)
WHERE first_term_term_gpa IS NOT NULL
GROUP BY CUBE (a.citizenship_ind, a.gender, a.reporting_ethnicity_code)
HAVING persons > 25
