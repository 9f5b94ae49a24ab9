-- The statistic behind each school feature of the main campus.
-- Builds on: campus_baselines
SELECT person_uid, profile_academic_period, prior_mean AS hs_inst_gpa,
       coalesce(group_level, 'none') AS group_level, group_code, statistic_period,
       number_of_students
FROM campus_baselines
WHERE campus = 'PWL'
