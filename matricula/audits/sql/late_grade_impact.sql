-- The school feature under all grades, and without those posted over 30 days after their period.
-- Builds on: hierarchical_prior_mean
WITH punctual AS (
    SELECT * FROM frz_gpa_by_term g
    WHERE (posted_at::DATE - (SELECT max(end_date) FROM academic_calendar c
                              WHERE c.academic_period = g.academic_period) > 30) IS NOT TRUE
), on_time AS (
    WITH frz_gpa_by_term AS (FROM punctual) FROM (${hierarchical_prior_mean})
)
SELECT person_uid, f.profile_academic_period, f.hs_inst_gpa AS full_mean,
       t.hs_inst_gpa AS on_time_mean,
       f.num_students_for_inst_gpa AS full_students, t.num_students_for_inst_gpa AS on_time_students
FROM hierarchical_prior_mean f JOIN on_time t USING (person_uid)
