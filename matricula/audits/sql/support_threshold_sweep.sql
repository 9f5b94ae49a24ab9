-- The school feature under six thresholds: whom each level serves, and the error.
-- Builds on: cohort_school, school_groups, all_group_statistics, first_term_labels
WITH thresholds (more_than) AS (
    VALUES (0), (5), (10), (25), (50), (100)
), per_level AS (
    SELECT DISTINCT ON (more_than, person_uid, depth)
           more_than, person_uid, profile_academic_period, depth, group_level, prior_mean
    FROM cohort_school
    JOIN school_groups USING (institution)
    JOIN all_group_statistics USING (group_level, group_code)
    JOIN thresholds ON number_of_students > more_than
    WHERE campus = 'PWL' AND statistic_period <= profile_academic_period
      AND profile_academic_period IN (SELECT academic_period FROM academic_calendar)
    ORDER BY statistic_period DESC, group_number, group_code
), chosen AS (
    SELECT DISTINCT ON (more_than, person_uid) * FROM per_level
    WHERE prior_mean IS NOT NULL
    ORDER BY depth
)
SELECT more_than,
       count(DISTINCT person_uid) FILTER (group_level = 'school') AS school_persons,
       count(DISTINCT person_uid) FILTER (group_level = 'cluster') AS cluster_persons,
       count(DISTINCT person_uid) FILTER (group_level = 'nation') AS nation_persons,
       (SELECT count(*) FROM cohort_school) - count(DISTINCT person_uid) AS none_persons,
       sqrt(avg((first_term_term_gpa - prior_mean) ** 2)) AS rmse
FROM thresholds
LEFT JOIN chosen USING (more_than)
LEFT JOIN first_term_labels USING (person_uid, profile_academic_period)
GROUP BY more_than
