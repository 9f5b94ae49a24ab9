-- Rows and distinct rows per intended key of every raw source; then the defects per source.
WITH keys (source_table, key, copies, variants) AS (
    SELECT 'student_profile_pu',
           [r.person_uid::VARCHAR, r.profile_academic_period],
           count(*), count(DISTINCT r)
    FROM student_profile_pu r GROUP BY 2
    UNION ALL
    SELECT 'frz_gpa_by_term',
           [r.person_uid::VARCHAR, r.academic_period, r.freeze_event, r.academic_study_value,
            r.gpa_type],
           count(*), count(DISTINCT r)
    FROM frz_gpa_by_term r GROUP BY 2
    UNION ALL
    SELECT 'previous_education',
           [r.person_uid::VARCHAR, r.institution],
           count(*), count(DISTINCT r)
    FROM previous_education r GROUP BY 2
    UNION ALL
    SELECT 'secondary_school_subject',
           [r.person_uid::VARCHAR, r.institution, r.subject],
           count(*), count(DISTINCT r)
    FROM secondary_school_subject r GROUP BY 2
    UNION ALL
    SELECT 'person_detail_pu',
           [r.person_uid::VARCHAR],
           count(*), count(DISTINCT r)
    FROM person_detail_pu r GROUP BY 2
    UNION ALL
    SELECT 'institution',
           [r.institution],
           count(*), count(DISTINCT r)
    FROM institution r GROUP BY 2
    UNION ALL
    SELECT 'high_school_clusters',
           [r.institution],
           count(*), count(DISTINCT r)
    FROM high_school_clusters r GROUP BY 2
    UNION ALL
    SELECT 'academic_calendar',
           [r.academic_period],
           count(*), count(DISTINCT r)
    FROM academic_calendar r GROUP BY 2
), sources (source_table) AS (
    VALUES ('student_profile_pu'), ('frz_gpa_by_term'), ('previous_education'),
           ('secondary_school_subject'), ('person_detail_pu'), ('institution'),
           ('high_school_clusters'), ('academic_calendar')
)
SELECT source_table, coalesce(sum(copies), 0)::BIGINT AS row_count,
       coalesce(sum(copies) - sum(variants), 0)::BIGINT AS repeated_rows,
       coalesce(sum(copies) FILTER (NOT complete), 0)::BIGINT AS null_key_rows,
       count(*) FILTER (complete AND variants > 1) AS conflicting_keys,
       coalesce(max(copies) FILTER (complete), 0) AS max_rows_per_key
FROM sources
LEFT JOIN (SELECT *, list_count(key) = len(key) AS complete FROM keys) USING (source_table)
GROUP BY source_table
