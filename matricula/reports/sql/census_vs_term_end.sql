-- Each student's latest provisional GPA against their latest final one.
WITH latest AS (
    SELECT DISTINCT ON (person_uid, academic_period, freeze_event) *
    FROM frz_gpa_by_term
    WHERE academic_study_value = 'UG' AND gpa_type = 'I' AND gpa IS NOT NULL
    ORDER BY posted_at DESC NULLS LAST, gpa DESC
)
SELECT academic_period, count(*) AS students,
       sum(abs(c.gpa - f.gpa))::DOUBLE / count(*) AS mean_abs_change,
       count(*) FILTER (c.gpa <= 2 AND f.gpa <= 2) AS both_probation,
       count(*) FILTER (c.gpa <= 2 AND f.gpa > 2) AS census_only,
       count(*) FILTER (c.gpa > 2 AND f.gpa <= 2) AS term_end_only
FROM latest c JOIN latest f USING (person_uid, academic_period)
WHERE c.freeze_event = 'CENSUS' AND f.freeze_event = 'TERM_END'
GROUP BY academic_period
