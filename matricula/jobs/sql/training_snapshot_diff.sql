-- The training table under the grades posted before June 2022, against that under all grades.
-- Builds on: training_table
WITH early_grades AS (
    SELECT * FROM frz_gpa_by_term WHERE posted_at < TIMESTAMP '2022-06-01'
), earlier AS (
    WITH frz_gpa_by_term AS (FROM early_grades)
    SELECT person_uid, profile_academic_period, hs_inst_gpa AS old_mean, count(*) AS old_count
    FROM (${training_table})
    GROUP BY ALL
), later AS (
    SELECT person_uid, profile_academic_period, hs_inst_gpa AS new_mean, count(*) AS new_count
    FROM training_table
    GROUP BY ALL
)
SELECT profile_academic_period, coalesce(sum(old_count), 0)::BIGINT AS old_rows,
       sum(new_count)::BIGINT AS new_rows, count(*) - count(old_count) AS added_persons,
       count(old_count) FILTER (
           abs(old_mean - new_mean) > 1e-9 OR (old_mean IS NULL) <> (new_mean IS NULL)
       ) AS changed_persons
FROM later LEFT JOIN earlier USING (person_uid, profile_academic_period)
GROUP BY ALL
