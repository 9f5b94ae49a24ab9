-- Distinct persons per period under ever more conditions.
-- Builds on: first_time_rows, first_term_labels, latest_real_school
WITH stages AS (
    SELECT person_uid, profile_academic_period, 'enrolled' AS stage FROM student_profile_pu
    UNION SELECT person_uid, profile_academic_period, 'undergraduate' FROM student_profile_pu
          WHERE profile_level = 'UG'
    UNION SELECT person_uid, profile_academic_period, 'first_time' FROM student_profile_pu
          WHERE profile_level = 'UG' AND profile_firstime_fulltime_ind = 'Y'
    UNION SELECT person_uid, profile_academic_period, 'entrants' FROM entrant_rows
    UNION SELECT person_uid, profile_academic_period, 'labelled' FROM first_term_labels
    UNION SELECT person_uid, profile_academic_period, 'beginners' FROM first_time_rows
          WHERE campus = 'PWL' AND is_beginner
    UNION SELECT person_uid, profile_academic_period, 'with_school'
          FROM first_time_rows JOIN latest_real_school USING (person_uid)
          WHERE campus = 'PWL' AND is_beginner
)
SELECT * FROM stages PIVOT (
    count(person_uid) FOR stage IN (
        'enrolled', 'undergraduate', 'first_time', 'entrants', 'labelled', 'beginners',
        'with_school'
    )
)
WHERE profile_academic_period IS NOT NULL
