-- Each person's latest school and its date.
-- Builds on: latest_school_by_date
SELECT DISTINCT person_uid, s.institution, secondary_school_grad_date AS grad_date
FROM latest_school_by_date s JOIN latest_dated_rows USING (person_uid)
