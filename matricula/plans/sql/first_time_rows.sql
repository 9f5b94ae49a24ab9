-- The profile rows of first-time, full-time undergraduates at any campus.
SELECT person_uid, profile_academic_period, profile_reporting_campus AS campus,
       profile_admissions_population IN ('B', 'SB')
         AND profile_academic_period[5:] <> '30' AS is_beginner
FROM student_profile_pu
WHERE profile_level = 'UG' AND profile_firstime_fulltime_ind = 'Y'
  AND person_uid IS NOT NULL AND profile_academic_period IS NOT NULL AND campus IS NOT NULL
