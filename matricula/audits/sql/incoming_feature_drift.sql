-- The binned features of the incoming entrants against those of earlier graded label rows.
-- Builds on: training_table, scoring_table
WITH students AS (
    SELECT *, false AS is_new FROM training_table
    WHERE first_term_term_gpa IS NOT NULL AND profile_academic_period < '202510'
    UNION ALL BY NAME SELECT *, true AS is_new FROM scoring_table
), bins AS (
    SELECT feature,
           CASE WHEN abs(round(x, 6)) <= 5 THEN floor(round(x, 6) * 4)
                ELSE sign(x) * (20 + floor(log2(abs(round(x, 6))))) END AS bin,
           count(*) FILTER (NOT is_new) AS known, count(*) FILTER (is_new) AS incoming
    FROM (SELECT is_new, COLUMNS('^(citizenship|gender|race|hs|num)_')::DOUBLE FROM students)
         UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (is_new))))
    GROUP BY ALL
), shares AS (
    SELECT *, known / nullif(sum(known) OVER (PARTITION BY feature), 0) AS p,
           incoming / nullif(sum(incoming) OVER (PARTITION BY feature), 0) AS q
    FROM bins
)
SELECT feature, sum(known)::BIGINT AS training_rows, sum(incoming)::BIGINT AS incoming_rows,
       sum(p * (bin IS NULL)::INT) AS training_missing_rate,
       sum(q * (bin IS NULL)::INT) AS incoming_missing_rate,
       sum(abs(p - q)) / 2 AS shifted_share
FROM shares
GROUP BY feature
