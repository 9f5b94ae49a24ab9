-- Each person's high-school records with their latest date, or all of them if none is dated.
-- Builds on: high_school_rows
SELECT * FROM high_school_rows
QUALIFY rank() OVER (PARTITION BY person_uid
                     ORDER BY secondary_school_grad_date DESC NULLS LAST) = 1
