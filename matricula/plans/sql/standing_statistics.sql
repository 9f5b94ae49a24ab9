-- Per campus, listed school, calendar period and level: the latest statistic, if it has a mean.
-- Builds on: school_groups, group_statistics
SELECT campus, institution, academic_period, depth, group_level, group_code, statistic_period,
       number_of_students, prior_mean
FROM school_groups
JOIN group_statistics USING (group_level, group_code)
JOIN academic_calendar ON statistic_period <= academic_period
QUALIFY prior_mean IS NOT NULL AND 1 = row_number() OVER (
    PARTITION BY campus, institution, academic_period, depth
    ORDER BY statistic_period DESC, group_number, group_code
)
