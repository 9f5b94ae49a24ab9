-- The day of every logged operation as it would appear in a dated table name.
SELECT schema_name, table_name, strftime(event_time, '%d_%b_%Y') AS date_stamp FROM build_log
