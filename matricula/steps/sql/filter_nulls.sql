-- The education rows of known persons that lack their school or their graduation date.
SELECT * FROM previous_education
WHERE person_uid IS NOT NULL AND (institution IS NULL OR secondary_school_grad_date IS NULL)
