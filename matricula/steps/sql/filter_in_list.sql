-- The profile rows of students who were admitted as beginners.
SELECT * FROM student_profile_pu WHERE profile_admissions_population IN ('B', 'SB')
