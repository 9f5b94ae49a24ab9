-- The five tables of a build that was stopped after the second.
-- Builds on: training_table
SELECT 'dep_var' AS table_name, 1 AS built_in_run, count(*) AS row_count FROM first_term_labels
UNION ALL SELECT 'personal_details', 1, count(*) FROM demographic_indicators
UNION ALL SELECT 'hs_inst_gpa', 2, count(*) FROM hierarchical_prior_mean
UNION ALL SELECT 'hs_core_gpa', 2, count(*) FROM core_gpa
UNION ALL SELECT 'demo_input_table_xyz_16_sep_2024', 2, count(*) FROM training_table
