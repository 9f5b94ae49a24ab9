-- Per person, the summed weight of their records with each gender code, repeats included.
SELECT person_uid, count(*) FILTER (gender = 'M') AS gender_m,
       count(*) FILTER (gender = 'F') AS gender_f
FROM person_detail_pu
GROUP BY ALL
