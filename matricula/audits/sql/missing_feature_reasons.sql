-- For each entrant and high-school feature, the first step of its build that found nothing.
-- Builds on: entrant_rows, hierarchical_prior_mean, latest_school_by_date, core_gpa
WITH reasons AS (
    SELECT e.profile_academic_period,
           CASE WHEN person_uid NOT IN (SELECT person_uid FROM first_time_rows
                                        WHERE campus = 'PWL' AND is_beginner) THEN 'not_a_beginner'
                WHEN h.institution IS NULL THEN 'no_real_school'
                WHEN NOT EXISTS (FROM institution i WHERE i.institution = h.institution)
                     THEN 'school_not_listed'
                WHEN NOT EXISTS (FROM academic_calendar
                                 WHERE academic_period = h.profile_academic_period)
                     THEN 'period_not_listed'
                WHEN h.hs_inst_gpa IS NULL THEN 'too_little_history' END AS hs_inst_gpa,
           CASE WHEN l.person_uid IS NULL THEN 'no_high_school'
                WHEN l.institution IS NULL THEN 'school_code_missing'
                WHEN c.person_uid IS NULL THEN 'no_core_row'
                WHEN c.hs_core_gpa IS NULL THEN 'no_readable_gpa' END AS hs_core_gpa
    FROM (SELECT DISTINCT * FROM entrant_rows) e
    LEFT JOIN hierarchical_prior_mean h USING (person_uid)
    LEFT JOIN latest_school_by_date l USING (person_uid)
    LEFT JOIN core_gpa c USING (person_uid)
)
SELECT profile_academic_period, feature, reason, count(*) AS entrants
FROM reasons UNPIVOT (reason FOR feature IN (hs_inst_gpa, hs_core_gpa))
GROUP BY ALL
