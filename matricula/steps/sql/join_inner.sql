-- Every enrolment with each GPA row of that person and period.
SELECT person_uid, profile_academic_period, profile_level, freeze_event, gpa_type, gpa
FROM student_profile_pu JOIN frz_gpa_by_term USING (person_uid)
WHERE academic_period = profile_academic_period
