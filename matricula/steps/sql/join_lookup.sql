-- Every education row with its school's nation; a school listed twice repeats the row.
SELECT person_uid, e.institution, nation FROM previous_education e
LEFT JOIN institution USING (institution)
