-- The greatest code among a person's latest records; null if one of them has no code.
-- Builds on: latest_dated_rows
SELECT person_uid, CASE WHEN count(institution) = count(*) THEN max(institution) END AS institution
FROM latest_dated_rows
GROUP BY person_uid
