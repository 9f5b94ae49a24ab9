-- Every term GPA with its eight threshold flags, which are 0 where the GPA is unknown.
SELECT person_uid, academic_period, gpa,
       ((gpa < 2.25) IS TRUE)::INT AS gpa_225_ind,
       ((gpa < 2.5) IS TRUE)::INT AS gpa_25_ind,
       ((gpa < 2.75) IS TRUE)::INT AS gpa_275_ind,
       ((gpa < 3) IS TRUE)::INT AS gpa_3_ind,
       ((gpa < 3.25) IS TRUE)::INT AS gpa_325_ind,
       ((gpa < 3.5) IS TRUE)::INT AS gpa_35_ind,
       ((gpa < 3.75) IS TRUE)::INT AS gpa_375_ind,
       ((gpa < 4) IS TRUE)::INT AS gpa_4_ind
FROM frz_gpa_by_term
