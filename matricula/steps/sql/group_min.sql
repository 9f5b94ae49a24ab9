-- Each beginner's earliest period as one.
-- Builds on: first_time_rows
SELECT DISTINCT ON (person_uid) person_uid, profile_academic_period
FROM first_time_rows
WHERE campus = 'PWL' AND is_beginner
ORDER BY profile_academic_period
