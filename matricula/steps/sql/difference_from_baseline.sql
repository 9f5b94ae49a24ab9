-- Each beginner's own school GPA, the mean it is measured against, and the difference.
-- Builds on: campus_baselines
SELECT person_uid, hs_gpa, prior_mean AS hs_inst_gpa, hs_gpa - prior_mean AS difference
FROM campus_baselines
WHERE campus = 'PWL'
