-- Each cluster's prior means, handed to every distinct school of the cluster.
-- Builds on: cluster_prior_mean
SELECT DISTINCT institution, cluster, profile_academic_period, number_of_students, cluster_inst_gpa
FROM high_school_clusters JOIN cluster_prior_mean USING (cluster)
