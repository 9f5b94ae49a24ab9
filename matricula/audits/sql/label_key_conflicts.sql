-- Label keys with more than one row.
-- Builds on: first_term_labels
SELECT pk1, count(*) AS label_rows, count(DISTINCT person_uid) AS persons,
       count(DISTINCT first_term_term_gpa) AS distinct_gpas,
       count(DISTINCT probation_ind) = 2 AS probation_conflict
FROM first_term_labels
WHERE pk1 IS NOT NULL
GROUP BY pk1
HAVING label_rows > 1
