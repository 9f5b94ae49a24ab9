-- Builds and latest times per logged table.
SELECT schema_name, table_name, count(DISTINCT event_time) FILTER (is_build) AS builds,
       max(event_time) FILTER (is_build) AS last_build_time, max(event_time) AS last_event_time
FROM (SELECT *, action = 'CREATE' AND object_type = 'TABLE' AS is_build FROM build_log)
GROUP BY ALL
