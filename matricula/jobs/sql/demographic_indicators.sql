-- Per person, their distinct records with each code.
SELECT person_uid,
       count(*) FILTER (citizenship_ind = 'N') AS citizenship_ind_n,
       count(*) FILTER (citizenship_ind = 'Y') AS citizenship_ind_y,
       count(*) FILTER (gender = 'M') AS gender_m,
       count(*) FILTER (gender = 'F') AS gender_f,
       count(*) FILTER (reporting_ethnicity_code = 'A') AS race_amind,
       count(*) FILTER (reporting_ethnicity_code = 'B') AS race_white,
       count(*) FILTER (reporting_ethnicity_code = 'C') AS race_black,
       count(*) FILTER (reporting_ethnicity_code = 'D') AS race_asian,
       count(*) FILTER (reporting_ethnicity_code = 'F') AS race_nathaw,
       count(*) FILTER (reporting_ethnicity_code = 'I') AS race_int,
       count(*) FILTER (reporting_ethnicity_code = 'X') AS race_2more,
       count(*) FILTER (reporting_ethnicity_code = 'Y') AS race_hisplat,
       count(*) FILTER (reporting_ethnicity_code = 'Z') AS race_unk
FROM (SELECT DISTINCT * FROM person_detail_pu WHERE person_uid IS NOT NULL)
GROUP BY person_uid
