-- Each distinct entrant with their high-school features.
-- Builds on: entrant_rows, student_features
SELECT DISTINCT person_uid, profile_academic_period, institution, hs_inst_gpa,
       num_students_for_inst_gpa, hs_gpa_vs_hs_inst_gpa_diff, hs_core_gpa
FROM entrant_rows LEFT JOIN student_features USING (person_uid)
