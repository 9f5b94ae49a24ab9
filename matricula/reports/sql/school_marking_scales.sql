-- The scale of a real school's median possible mark, and the share of its marks that fit it.
-- Builds on: transcript_values
WITH marks AS (
    SELECT institution, gpa_value,
           -quantile_disc(-gpa_value, 0.5) FILTER (gpa_value BETWEEN 0 AND 100)
               OVER (PARTITION BY institution) AS middle
    FROM transcript_values
    WHERE institution NOT IN ('UNKHSC', 'UNKHS1', 'UNKHS2', 'UNKHS3') AND gpa_value IS NOT NULL
), scaled AS (
    SELECT *, CASE WHEN middle <= 5 THEN 4 WHEN middle <= 10 THEN 10 WHEN middle > 10 THEN 100 END
               AS scale
    FROM marks
)
SELECT institution, count(*) AS marks, scale,
       count(*) FILTER (gpa_value BETWEEN 0 AND IF(scale = 4, 5, scale)) / count(*)
           AS share_on_scale
FROM scaled
GROUP BY institution, scale
