-- Save all earlier education, then replace the table with its own high-school rows.
-- Builds on: high_school_rows
SELECT * FROM high_school_rows
