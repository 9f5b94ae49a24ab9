-- The stream ends with the batch job's table.
-- Builds on: demographic_indicators
SELECT * FROM demographic_indicators
