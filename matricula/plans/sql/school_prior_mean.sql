-- The main campus's statistics of schools.
-- Builds on: group_statistics
SELECT group_code AS institution, statistic_period AS profile_academic_period, number_of_students,
       prior_mean AS hs_inst_gpa
FROM group_statistics
WHERE campus = 'PWL' AND group_level = 'school'
