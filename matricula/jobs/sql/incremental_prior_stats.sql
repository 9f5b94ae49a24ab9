-- The main campus's statistics of all three levels, computed at once.
-- Builds on: group_statistics
SELECT group_level, group_code, statistic_period AS profile_academic_period, number_of_students,
       prior_mean
FROM group_statistics
WHERE campus = 'PWL'
