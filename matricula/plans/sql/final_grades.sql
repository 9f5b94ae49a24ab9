-- Institutional end-of-term GPAs at any level, with the period also under its name in the profile.
SELECT *, academic_period AS profile_academic_period
FROM frz_gpa_by_term
WHERE freeze_event = 'TERM_END' AND gpa_type = 'I'
