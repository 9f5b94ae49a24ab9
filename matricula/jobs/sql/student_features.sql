-- The eighteen features of every person who has any.
-- Builds on: demographic_indicators, hierarchical_prior_mean, core_gpa
SELECT * EXCLUDE (profile_academic_period)
FROM demographic_indicators
FULL JOIN hierarchical_prior_mean USING (person_uid)
FULL JOIN core_gpa USING (person_uid)
