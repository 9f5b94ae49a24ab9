-- Every term GPA with its probation flag, which is unknown where the GPA is.
SELECT person_uid, academic_period, gpa, (gpa <= 2)::INT AS probation_ind FROM frz_gpa_by_term
