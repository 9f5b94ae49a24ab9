-- The sizes of a snapshot of the grades posted before June 2022, and of one of all grades.
-- Builds on: entrant_rows, final_grades, school_context
WITH published AS (
    SELECT person_uid, posted_at
    FROM entrant_rows
    JOIN final_grades USING (person_uid, profile_academic_period)
    LEFT JOIN school_context USING (person_uid)
    WHERE academic_study_value = 'UG'
)
SELECT 'demo_input_table_zyx_01_jun_2022' AS table_name, count(*) AS row_count,
       count(DISTINCT person_uid) AS persons
FROM published WHERE posted_at < TIMESTAMP '2022-06-01'
UNION ALL
SELECT 'demo_input_table_zyx_16_sep_2024', count(*), count(DISTINCT person_uid) FROM published
