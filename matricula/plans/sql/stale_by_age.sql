-- Tables last built before the day of the extract.
-- Builds on: last_builds
SELECT *, (DATE '2024-09-16' - last_build_date)::INT AS age_days, (age_days > 0) IS TRUE AS is_stale
FROM last_builds
