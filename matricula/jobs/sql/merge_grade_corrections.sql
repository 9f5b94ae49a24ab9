-- The best-ranked posting of each complete key.
SELECT DISTINCT ON (person_uid, academic_period, freeze_event, academic_study_value, gpa_type)
       person_uid, academic_period, freeze_event, academic_study_value, gpa_type, id, gpa, posted_at
FROM frz_gpa_by_term
WHERE COLUMNS(* EXCLUDE (id, gpa, posted_at)) IS NOT NULL
ORDER BY posted_at DESC NULLS LAST, gpa DESC NULLS LAST, id DESC NULLS LAST
