-- The day of every logged operation, as a date and as ISO text.
SELECT schema_name, table_name, event_time::DATE AS event_date,
       event_date::VARCHAR AS event_date_text
FROM build_log
