-- The schools of a person's latest records, where there are several.
-- Builds on: latest_dated_rows
SELECT person_uid, institution, secondary_school_grad_date AS grad_date,
       count(*) OVER (PARTITION BY person_uid) AS tied_schools, count(*) AS row_count
FROM latest_dated_rows
WHERE institution IS NOT NULL
GROUP BY person_uid, institution, grad_date
QUALIFY tied_schools > 1
