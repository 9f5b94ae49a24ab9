-- The number of rows that each label row matches in each feature table.
-- Builds on: first_term_labels, demographic_indicators, hierarchical_prior_mean, core_gpa
WITH tables (feature_table) AS (
    VALUES ('personal_details'), ('hs_inst_gpa'), ('hs_core_gpa'), ('hs_context_features'),
           ('aid_features')
), offered (source, person_uid, year_digits) AS (
    SELECT 'aid_features', person_uid, aid_year[3:4] FROM aid_features
    UNION ALL SELECT 'personal_details', person_uid, NULL FROM demographic_indicators
    UNION ALL SELECT 'hs_inst_gpa', person_uid, NULL FROM hierarchical_prior_mean
    UNION ALL SELECT 'hs_core_gpa', person_uid, NULL FROM core_gpa
    UNION ALL SELECT 'hs_context_features', person_uid, NULL FROM hs_context_features
), matched AS (
    SELECT feature_table,
           (SELECT count(*) FROM offered o
            WHERE source = feature_table AND o.person_uid = l.person_uid
              AND (source <> 'aid_features'
                   OR year_digits = profile_academic_period[3:4])) AS matches
    FROM (SELECT *, unnest((SELECT list(feature_table) FROM tables)) AS feature_table
          FROM first_term_labels) l
)
SELECT feature_table, count(matches) AS label_rows,
       count(*) FILTER (matches = 0) AS unmatched_rows,
       count(*) FILTER (matches > 1) AS multiplied_rows,
       (coalesce(sum(matches), 0) + unmatched_rows)::BIGINT AS joined_rows
FROM tables LEFT JOIN matched USING (feature_table)
GROUP BY feature_table
