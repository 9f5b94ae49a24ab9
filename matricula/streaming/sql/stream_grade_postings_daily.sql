-- Final grades per posting day and period.
-- Builds on: final_grades
SELECT posted_at::DATE AS posted_day, academic_period, count(*) AS postings,
       count(*) FILTER (gpa <= 2) AS probation_postings,
       (posted_at::DATE - period_end)::INT AS days_after_end
FROM final_grades
LEFT JOIN (SELECT academic_period, max(end_date) AS period_end FROM academic_calendar GROUP BY ALL)
  USING (academic_period)
WHERE posted_at IS NOT NULL AND academic_period IS NOT NULL
GROUP BY ALL
