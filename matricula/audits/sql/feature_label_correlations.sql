-- Pearson's correlation per feature and target, where both vary.
-- Builds on: feature_values
SELECT feature, target, count(x + y) AS pair_count,
       CASE WHEN count(DISTINCT x) FILTER (y IS NOT NULL) > 1
             AND count(DISTINCT y) FILTER (x IS NOT NULL) > 1 THEN corr(x, y) END AS correlation
FROM feature_values UNPIVOT INCLUDE NULLS (y FOR target IN (first_term_term_gpa, probation_ind))
GROUP BY ALL
