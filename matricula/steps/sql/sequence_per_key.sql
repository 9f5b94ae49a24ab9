-- Each student's registrations, numbered by period and course.
SELECT person_uid, academic_period, course_identification, row_number() OVER by_time AS nr
FROM course_base
WHERE person_uid IS NOT NULL
WINDOW by_time AS (
    PARTITION BY person_uid ORDER BY academic_period NULLS LAST, course_identification NULLS LAST
)
