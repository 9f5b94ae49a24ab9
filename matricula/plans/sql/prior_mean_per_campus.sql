-- The school feature of every campus.
-- Builds on: campus_baselines
SELECT campus, person_uid, profile_academic_period, institution, prior_mean AS hs_inst_gpa,
       CASE WHEN group_level = 'school' THEN number_of_students END AS num_students_for_inst_gpa,
       hs_gpa - prior_mean AS hs_gpa_vs_hs_inst_gpa_diff
FROM campus_baselines
