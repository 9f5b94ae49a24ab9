-- The values of the code columns that are not wanted, and the wanted code each resembles.
WITH wanted (column_name, codes) AS (
    VALUES ('profile_level', ['UG']),
           ('profile_firstime_fulltime_ind', ['Y']),
           ('profile_reporting_campus', ['PWL']),
           ('profile_admissions_population', ['B', 'SB']),
           ('freeze_event', ['TERM_END']),
           ('academic_study_value', ['UG']),
           ('gpa_type', ['I']),
           ('institution_type', ['H']),
           ('subject', ['CORE']),
           ('citizenship_ind', ['N', 'Y']),
           ('gender', ['M', 'F']),
           ('reporting_ethnicity_code', ['A', 'B', 'C', 'D', 'F', 'I', 'X', 'Y', 'Z'])
), records AS (
    SELECT COLUMNS(*)::VARCHAR FROM student_profile_pu
    UNION ALL BY NAME SELECT freeze_event, academic_study_value, gpa_type FROM frz_gpa_by_term
    UNION ALL BY NAME SELECT institution_type FROM previous_education
    UNION ALL BY NAME SELECT subject FROM secondary_school_subject
    UNION ALL BY NAME SELECT * EXCLUDE (person_uid) FROM person_detail_pu
), cells AS (
    SELECT column_name, code_value,
           translate(trim(code_value, ' '), 'abcdefghijklmnopqrstuvwxyz',
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS tidied
    FROM records UNPIVOT (code_value FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, code_value, count(*) AS row_count,
       CASE WHEN list_contains(codes, tidied) THEN tidied END AS near_code
FROM cells JOIN wanted USING (column_name)
WHERE NOT list_contains(codes, code_value)
GROUP BY ALL
