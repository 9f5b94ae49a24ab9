-- The high-school records of known persons.
SELECT * FROM previous_education WHERE institution_type = 'H' AND person_uid IS NOT NULL
