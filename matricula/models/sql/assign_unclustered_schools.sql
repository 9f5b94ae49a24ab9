-- The nearest cluster centre for each school that has a point and no cluster.
-- Builds on: transcript_values
WITH points AS (
    SELECT institution, avg(gpa_value) FILTER (subject = 'CORE') AS x,
           avg(gpa_value) FILTER (subject = 'ENGL') AS y,
           avg(gpa_value) FILTER (subject = 'MATH') AS z
    FROM transcript_values
    WHERE institution NOT IN ('UNKHSC', 'UNKHS1', 'UNKHS2', 'UNKHS3') AND gpa_value BETWEEN 0 AND 5
    GROUP BY institution
    HAVING x + y + z IS NOT NULL
), members AS (
    SELECT DISTINCT * FROM high_school_clusters WHERE cluster IS NOT NULL
), centres AS (
    SELECT cluster, [avg(x), avg(y), avg(z)] AS centre
    FROM members JOIN points USING (institution)
    GROUP BY cluster
)
SELECT institution, nearest.*
FROM (FROM points ANTI JOIN members USING (institution)), LATERAL (
    SELECT cluster, list_distance([x, y, z], centre) AS distance
    FROM centres ORDER BY distance, cluster LIMIT 1
) nearest
