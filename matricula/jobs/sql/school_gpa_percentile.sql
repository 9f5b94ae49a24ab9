-- Each beginner against every earlier beginner from the same school who has a GPA.
-- Builds on: cohort_school
SELECT s.person_uid, s.profile_academic_period, s.institution, s.hs_gpa,
       count(p.hs_gpa) AS peer_count,
       CASE WHEN count(p.hs_gpa) > 25 THEN avg((sign(s.hs_gpa - p.hs_gpa) + 1) / 2) END
           AS gpa_percentile
FROM cohort_school s
LEFT JOIN cohort_school p
  ON p.institution = s.institution AND p.profile_academic_period < s.profile_academic_period
GROUP BY ALL
