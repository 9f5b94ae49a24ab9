-- Entrants, and how many are enrolled exactly one, two and three years after entry.
-- Builds on: first_term_labels
WITH entrants AS (
    SELECT person_uid, profile_academic_period,
           CASE WHEN min(first_term_term_gpa) <= 2 THEN 'probation'
                WHEN count(first_term_term_gpa) = 0 THEN 'unknown' ELSE 'good' END AS standing
    FROM first_term_labels
    WHERE regexp_full_match(profile_academic_period, '[0-9]{6}')
    GROUP BY ALL
), later AS (
    SELECT e.*, TRY_CAST(p.profile_academic_period AS INT)
                - TRY_CAST(e.profile_academic_period AS INT) AS gap
    FROM entrants e JOIN student_profile_pu p USING (person_uid)
    WHERE regexp_full_match(p.profile_academic_period, '[0-9]{6}')
)
SELECT profile_academic_period, standing, count(DISTINCT person_uid) AS entrants,
       count(DISTINCT person_uid) FILTER (gap = 100) AS after_1_year,
       count(DISTINCT person_uid) FILTER (gap = 200) AS after_2_years,
       count(DISTINCT person_uid) FILTER (gap = 300) AS after_3_years
FROM later
GROUP BY ALL
