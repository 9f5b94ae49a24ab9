-- The school feature against the graded labels, per period and level.
-- Builds on: school_feature_lineage, first_term_labels
SELECT profile_academic_period, group_level, count(DISTINCT person_uid) AS persons,
       count(first_term_term_gpa) AS graded_rows,
       sum(first_term_term_gpa)::DOUBLE / count(first_term_term_gpa) AS mean_gpa,
       avg(hs_inst_gpa) FILTER (first_term_term_gpa IS NOT NULL) AS mean_feature,
       avg(abs(first_term_term_gpa - hs_inst_gpa)) AS mean_abs_error
FROM school_feature_lineage LEFT JOIN first_term_labels USING (person_uid, profile_academic_period)
GROUP BY ALL
