-- The school that wins each person's graduation date: the greatest code, or else a null one.
-- Builds on: high_school_rows
SELECT DISTINCT ON (person_uid, secondary_school_grad_date)
       person_uid, secondary_school_grad_date, institution
FROM high_school_rows
ORDER BY institution DESC NULLS FIRST
