-- The main campus's statistics of nations.
-- Builds on: group_statistics
SELECT group_code AS hs_nation, statistic_period AS profile_academic_period, number_of_students,
       prior_mean AS nation_inst_gpa
FROM group_statistics
WHERE campus = 'PWL' AND group_level = 'nation'
