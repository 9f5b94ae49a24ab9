-- Each person's high-school rows with their latest graduation date; all if none is dated.
-- Builds on: latest_dated_rows
SELECT * FROM latest_dated_rows
