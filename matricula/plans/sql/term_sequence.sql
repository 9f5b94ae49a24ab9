-- Final grades outside the summers, numbered per person.
-- Builds on: final_grades
SELECT person_uid, (row_number() OVER by_time)::INT AS nr, academic_period, gpa
FROM final_grades
WHERE person_uid IS NOT NULL AND academic_period[5:] <> '30'
WINDOW by_time AS (PARTITION BY person_uid ORDER BY academic_period, gpa NULLS LAST)
