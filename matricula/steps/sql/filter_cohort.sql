-- The profile rows of first-time, full-time undergraduates of the main campus.
SELECT * FROM student_profile_pu
WHERE [profile_level, profile_firstime_fulltime_ind, profile_reporting_campus] = ['UG', 'Y', 'PWL']
