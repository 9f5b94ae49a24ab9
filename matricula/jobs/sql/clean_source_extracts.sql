-- Every source row as its person, its codes inside and outside the key, and what else tells it from
-- another row of its key. A term GPA has nothing else, because only one row of a key stays.
WITH arrived (source_table, person, key_codes, other_codes, rest) AS (
    SELECT 'student_profile_pu', person_uid, [r.profile_academic_period], [r.profile_level,
           r.profile_firstime_fulltime_ind, r.profile_reporting_campus,
           r.profile_admissions_population], [] FROM student_profile_pu r
    UNION ALL
    SELECT 'frz_gpa_by_term', person_uid, [r.academic_period, r.freeze_event,
           r.academic_study_value, r.gpa_type], [], [] FROM frz_gpa_by_term r
    UNION ALL
    SELECT 'previous_education', person_uid, [r.institution], [r.institution_type],
           [r.secondary_school_grad_date::VARCHAR, r.school_gpa::VARCHAR] FROM previous_education r
    UNION ALL
    SELECT 'secondary_school_subject', person_uid, [r.institution, r.subject], [], [r.gpa::VARCHAR]
           FROM secondary_school_subject r
    UNION ALL
    SELECT 'person_detail_pu', person_uid, [], [r.citizenship_ind, r.gender,
           r.reporting_ethnicity_code], [] FROM person_detail_pu r
    UNION ALL
    SELECT 'institution', 0, [r.institution], [r.nation], [] FROM institution r
    UNION ALL
    SELECT 'high_school_clusters', 0, [r.institution], [], [r.cluster::VARCHAR] FROM
           high_school_clusters r
    UNION ALL
    SELECT 'academic_calendar', 0, [r.academic_period], [], [r.start_date::VARCHAR,
           r.end_date::VARCHAR] FROM academic_calendar r
), mended AS (
    SELECT *, [nullif(translate(trim(code, ' '), 'abcdefghijklmnopqrstuvwxyz',
                                'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '')
               FOR code IN key_codes || other_codes] AS codes
    FROM arrived
), keys AS (
    SELECT source_table, person, codes[:len(key_codes)] AS key, count(*) AS copies,
           count(*) FILTER (codes IS DISTINCT FROM key_codes || other_codes) AS changed,
           count(DISTINCT (codes, rest)) AS variants
    FROM mended
    GROUP BY ALL
), judged AS (
    SELECT *, person IS NOT NULL AND len([code FOR code IN key IF code IS NULL]) = 0 AS is_whole
    FROM keys
)
SELECT source_table,
       coalesce(sum(copies), 0)::BIGINT AS input_rows,
       coalesce(sum(changed), 0)::BIGINT AS mended_rows,
       coalesce(sum(copies) FILTER (NOT is_whole), 0)::BIGINT AS quarantined_rows,
       coalesce(sum(copies - variants) FILTER (is_whole), 0)::BIGINT AS dropped_rows,
       coalesce(sum(variants) FILTER (is_whole), 0)::BIGINT AS clean_rows,
       count(*) FILTER (is_whole AND variants > 1) AS conflicting_keys
FROM unnest([
    'student_profile_pu', 'frz_gpa_by_term', 'previous_education', 'secondary_school_subject',
    'person_detail_pu', 'institution', 'high_school_clusters', 'academic_calendar'
]) AS sources (source_table)
LEFT JOIN judged USING (source_table)
GROUP BY source_table
