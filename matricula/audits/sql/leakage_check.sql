-- The school feature under the given grades, and with all GPAs from 201810 on set to 0.
-- Builds on: hierarchical_prior_mean
WITH zeroed AS (
    SELECT * REPLACE (CASE WHEN academic_period >= '201810' THEN gpa - gpa ELSE gpa END AS gpa)
    FROM frz_gpa_by_term
), changed AS (
    WITH frz_gpa_by_term AS (FROM zeroed) FROM (${hierarchical_prior_mean})
)
SELECT g.profile_academic_period, count(*) AS persons,
       count(*) FILTER (
           abs(g.hs_inst_gpa - c.hs_inst_gpa) > 1e-9
             OR (g.hs_inst_gpa IS NULL) <> (c.hs_inst_gpa IS NULL)
       ) AS changed_persons,
       avg(g.hs_inst_gpa) AS mean_given, avg(c.hs_inst_gpa) AS mean_changed
FROM hierarchical_prior_mean g JOIN changed c USING (person_uid)
GROUP BY ALL
