-- The term GPAs of known periods outside the summers.
SELECT * FROM frz_gpa_by_term WHERE academic_period[5:] <> '30'
