-- The incoming entrants with their features.
-- Builds on: entrant_rows, student_features
SELECT DISTINCT *
FROM entrant_rows LEFT JOIN student_features USING (person_uid)
WHERE profile_academic_period = '202510'
