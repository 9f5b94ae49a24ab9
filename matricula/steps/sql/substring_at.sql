-- The year, the digits matched with an aid year, and the term of every enrolment's period.
SELECT person_uid, profile_academic_period, profile_academic_period[1:4] AS academic_year,
       profile_academic_period[3:4] AS short_year, profile_academic_period[5:] AS term
FROM student_profile_pu
