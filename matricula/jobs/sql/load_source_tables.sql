-- Rows, nulls and distinct values of every column of the raw sources.
WITH figures AS (
    SELECT 'student_profile_pu' AS source_table, *
    FROM (UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS '\0'
                   FROM student_profile_pu) ON COLUMNS(*))
    UNION ALL
    SELECT 'frz_gpa_by_term' AS source_table, *
    FROM (UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS '\0'
                   FROM frz_gpa_by_term) ON COLUMNS(*))
    UNION ALL
    SELECT 'previous_education' AS source_table, *
    FROM (UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS '\0'
                   FROM previous_education) ON COLUMNS(*))
    UNION ALL
    SELECT 'secondary_school_subject' AS source_table, *
    FROM (UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS '\0'
                   FROM secondary_school_subject) ON COLUMNS(*))
    UNION ALL
    SELECT 'person_detail_pu' AS source_table, *
    FROM (UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS '\0'
                   FROM person_detail_pu) ON COLUMNS(*))
    UNION ALL
    SELECT 'institution' AS source_table, *
    FROM (UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS '\0'
                   FROM institution) ON COLUMNS(*))
    UNION ALL
    SELECT 'high_school_clusters' AS source_table, *
    FROM (UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS '\0'
                   FROM high_school_clusters) ON COLUMNS(*))
    UNION ALL
    SELECT 'academic_calendar' AS source_table, *
    FROM (UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS '\0'
                   FROM academic_calendar) ON COLUMNS(*))
)
SELECT source_table, name AS column_name, value[1] AS row_count, value[1] - value[2] AS null_count,
       value[3] AS distinct_count
FROM figures
