-- Label rows with the aid rows whose year shares characters 3 and 4 with their period.
-- Builds on: first_term_labels
SELECT l.person_uid, profile_academic_period, first_term_term_gpa, aid_year, aid_amount
FROM first_term_labels l
LEFT JOIN aid_features a
  ON a.person_uid = l.person_uid AND aid_year[3:4] = profile_academic_period[3:4]
