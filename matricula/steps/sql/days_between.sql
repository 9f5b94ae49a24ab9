-- The age of every logged operation on the day of the extract, in calendar days.
SELECT schema_name, table_name, action, (DATE '2024-09-16' - event_time::DATE)::INT AS age_days
FROM build_log
