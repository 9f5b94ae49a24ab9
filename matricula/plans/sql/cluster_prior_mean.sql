-- The main campus's statistics of clusters.
-- Builds on: group_statistics
SELECT group_code::INT AS cluster, statistic_period AS profile_academic_period, number_of_students,
       prior_mean AS cluster_inst_gpa
FROM group_statistics
WHERE campus = 'PWL' AND group_level = 'cluster'
