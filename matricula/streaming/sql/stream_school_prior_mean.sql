-- The stream ends with the batch query's rows.
-- Builds on: school_prior_mean
SELECT * FROM school_prior_mean
