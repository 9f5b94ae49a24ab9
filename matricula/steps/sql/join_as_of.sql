-- Every registration with the student's best overall GPA of the latest period up to its own.
SELECT r.person_uid, academic_period, course_identification, gpa_period, overall_gpa
FROM course_base r
ASOF LEFT JOIN (
    SELECT person_uid, academic_period AS gpa_period, max(gpa) AS overall_gpa
    FROM frz_gpa_by_term
    WHERE freeze_event = 'TERM_END' AND gpa_type = 'O'
    GROUP BY ALL
) g ON g.person_uid = r.person_uid AND academic_period >= gpa_period
