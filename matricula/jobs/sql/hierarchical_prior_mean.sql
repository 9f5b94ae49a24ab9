-- The school feature of the main campus.
-- Builds on: prior_mean_per_campus
SELECT * EXCLUDE (campus) FROM prior_mean_per_campus WHERE campus = 'PWL'
