-- Beginners whose two chosen schools differ.
-- Builds on: cohort_school, latest_school_by_date
SELECT person_uid, h.institution AS history_school, c.institution AS core_school,
       CASE WHEN core_school IS NULL THEN 'null_code'
            WHEN core_school IN ('UNKHSC', 'UNKHS1', 'UNKHS2', 'UNKHS3') THEN 'placeholder'
            ELSE 'undated' END AS reason
FROM cohort_school h JOIN latest_school_by_date c USING (person_uid)
WHERE history_school IS DISTINCT FROM core_school
