-- The statistics that rest on enough students.
-- Builds on: all_group_statistics
SELECT * FROM all_group_statistics WHERE number_of_students > 25
