-- Each beginner's school, cluster and nation mean, and the first of them that exists.
-- Builds on: hierarchical_prior_mean, carry_forward_means
SELECT person_uid, c.hs_inst_gpa AS school_mean, cluster_inst_gpa AS cluster_mean,
       nation_inst_gpa AS nation_mean, p.hs_inst_gpa
FROM hierarchical_prior_mean p
LEFT JOIN carry_forward_means c
  ON c.institution = p.institution AND academic_period = profile_academic_period
