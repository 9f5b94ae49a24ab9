-- The columns of the term GPAs that reach the label table, under their names there.
SELECT person_uid, id AS puid, academic_period, gpa AS first_term_term_gpa FROM frz_gpa_by_term
