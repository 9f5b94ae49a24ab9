-- Per campus, each beginner paired with their first-term grades and their school's cluster rows.
-- Builds on: campus_cohorts, final_grades
SELECT campus, person_uid, institution, cluster, hs_nation, profile_academic_period,
       gpa AS first_term_gpa
FROM campus_cohorts
JOIN final_grades USING (person_uid, profile_academic_period)
LEFT JOIN high_school_clusters USING (institution)
