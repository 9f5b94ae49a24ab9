-- Each person's latest graduation from a high school.
-- Builds on: latest_dated_rows
SELECT DISTINCT person_uid, secondary_school_grad_date AS grad_date FROM latest_dated_rows
