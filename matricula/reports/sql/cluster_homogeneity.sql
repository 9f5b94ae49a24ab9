-- Per cluster, the variance around its own mean and around its schools' means.
-- Builds on: first_term_history
SELECT cluster, count(DISTINCT institution) AS schools, count(DISTINCT person_uid) AS students,
       sum(first_term_gpa)::DOUBLE / count(first_term_gpa) AS mean_gpa,
       var_pop(first_term_gpa) AS total_variance,
       avg((first_term_gpa - school_mean) ** 2) AS within_school_variance
FROM (
    SELECT *, avg(first_term_gpa::DOUBLE) OVER (PARTITION BY cluster, institution) AS school_mean
    FROM first_term_history
    WHERE cluster IS NOT NULL AND first_term_gpa IS NOT NULL
)
GROUP BY cluster
