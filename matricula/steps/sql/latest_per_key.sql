-- Each person's latest record of a real high school, where an undated one counts as latest.
-- Builds on: latest_real_school
SELECT * FROM latest_real_school
