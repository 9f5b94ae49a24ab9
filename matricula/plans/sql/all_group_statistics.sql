-- For every group and period with a history row, the statistic of earlier rows.
-- Builds on: campus_histories
WITH members AS (
    SELECT *, 'school' AS group_level, institution AS group_code FROM campus_histories
    UNION ALL SELECT *, 'cluster', cluster::VARCHAR FROM campus_histories
    UNION ALL SELECT *, 'nation', hs_nation FROM campus_histories
), moments AS (
    SELECT DISTINCT campus, group_level, group_code, profile_academic_period AS statistic_period
    FROM members
)
SELECT campus, group_level, group_code, statistic_period,
       count(DISTINCT person_uid) AS number_of_students,
       sum(first_term_gpa)::DOUBLE / count(first_term_gpa) AS prior_mean
FROM moments JOIN members USING (campus, group_level, group_code)
WHERE profile_academic_period < statistic_period
GROUP BY ALL
