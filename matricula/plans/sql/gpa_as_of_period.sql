-- Each enrolment with the best-ranked overall GPA row at or before it.
SELECT DISTINCT ON (p.person_uid, profile_academic_period)
       p.person_uid, profile_academic_period, academic_period AS gpa_period, gpa AS overall_gpa
FROM student_profile_pu p
LEFT JOIN (FROM frz_gpa_by_term WHERE freeze_event = 'TERM_END' AND gpa_type = 'O') g
  ON g.person_uid = p.person_uid AND academic_period <= profile_academic_period
WHERE p.person_uid IS NOT NULL AND profile_academic_period IS NOT NULL
ORDER BY academic_period DESC, posted_at DESC NULLS LAST, gpa DESC NULLS LAST
