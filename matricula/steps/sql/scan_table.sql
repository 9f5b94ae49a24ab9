-- The enrolment extract, read with its declared and checked schema.
SELECT * FROM student_profile_pu
