-- Each looked-up key, null if incomplete, and whether its target exists.
WITH lookups (check_name, key, found) AS (
    SELECT 'school_listed', institution, institution IN (SELECT i.institution FROM institution i)
    FROM previous_education WHERE institution_type = 'H'
    UNION ALL
    SELECT 'school_clustered', institution,
           institution IN (SELECT institution FROM high_school_clusters)
    FROM previous_education WHERE institution_type = 'H'
    UNION ALL
    SELECT 'period_listed', profile_academic_period,
           profile_academic_period IN (SELECT academic_period FROM academic_calendar)
    FROM student_profile_pu
    UNION ALL
    SELECT 'person_detailed', person_uid::VARCHAR,
           person_uid IN (SELECT person_uid FROM person_detail_pu)
    FROM student_profile_pu
    UNION ALL
    SELECT 'grade_enrolled', person_uid || '/' || academic_period AS key,
           key IN (SELECT person_uid || '/' || profile_academic_period FROM student_profile_pu)
    FROM frz_gpa_by_term
    UNION ALL
    SELECT 'subject_attended', person_uid || '/' || institution AS key,
           key IN (SELECT person_uid || '/' || institution FROM previous_education)
    FROM secondary_school_subject
), checks (check_name) AS (
    VALUES ('school_listed'), ('school_clustered'), ('period_listed'), ('person_detailed'),
           ('grade_enrolled'), ('subject_attended')
)
SELECT check_name, count(lookups.check_name) AS checked_rows,
       checked_rows - count(key) AS null_key_rows,
       count(key) FILTER (found IS NOT TRUE) AS orphan_rows,
       count(DISTINCT key) FILTER (found IS NOT TRUE) AS orphan_keys
FROM checks LEFT JOIN lookups USING (check_name)
GROUP BY check_name
