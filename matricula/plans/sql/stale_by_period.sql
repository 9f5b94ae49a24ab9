-- Tables last built in another period than that of the extract.
-- Builds on: last_builds
SELECT *, (build_period <> current_period) IS TRUE AS is_stale
FROM (
    SELECT *,
           (SELECT max(academic_period) FROM academic_calendar
            WHERE last_build_date BETWEEN start_date AND end_date) AS build_period,
           (SELECT max(academic_period) FROM academic_calendar
            WHERE DATE '2024-09-16' BETWEEN start_date AND end_date) AS current_period
    FROM last_builds
)
