-- Each campus's beginners with the narrowest standing statistic of their school and period.
-- Builds on: campus_cohorts, standing_statistics
SELECT DISTINCT ON (c.campus, person_uid)
       c.*, group_level, group_code, statistic_period, number_of_students, prior_mean
FROM campus_cohorts c
LEFT JOIN standing_statistics s
  ON s.campus = c.campus AND s.institution = c.institution
    AND academic_period = profile_academic_period
ORDER BY depth
