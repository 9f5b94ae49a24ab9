-- The exact number of persons who attended each school.
SELECT institution, count(DISTINCT person_uid) AS students FROM previous_education GROUP BY ALL
