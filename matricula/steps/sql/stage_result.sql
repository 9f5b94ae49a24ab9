-- The entrants' profile rows, computed once and kept for several later jobs.
-- Builds on: entrant_rows
SELECT * FROM entrant_rows
