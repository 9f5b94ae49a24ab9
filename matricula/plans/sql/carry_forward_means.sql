-- The main campus's standing statistics side by side, for every school and period.
-- Builds on: standing_statistics, join_period_grid
SELECT institution, academic_period,
       max(prior_mean) FILTER (group_level = 'school') AS hs_inst_gpa,
       max(number_of_students) FILTER (group_level = 'school') AS number_of_students,
       max(prior_mean) FILTER (group_level = 'cluster') AS cluster_inst_gpa,
       max(prior_mean) FILTER (group_level = 'nation') AS nation_inst_gpa
FROM join_period_grid
LEFT JOIN (FROM standing_statistics WHERE campus = 'PWL') USING (institution, academic_period)
GROUP BY ALL
