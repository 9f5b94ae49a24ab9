-- The key and the features of the school context table.
SELECT person_uid, hs_zip, zip_median_income, zip_degree_share, hs_acceptance_rate
FROM hs_context_features
