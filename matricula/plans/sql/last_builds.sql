-- The day of each logged table's latest build.
SELECT schema_name, table_name,
       (max(event_time) FILTER (action = 'CREATE' AND object_type = 'TABLE'))::DATE
           AS last_build_date
FROM build_log
GROUP BY ALL
