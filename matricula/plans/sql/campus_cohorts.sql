-- Per campus, each beginner with their earliest period there and their school.
-- Builds on: first_time_rows, latest_real_school
SELECT campus, person_uid, s.institution,
       (SELECT min(nation) FROM institution i WHERE i.institution = s.institution) AS hs_nation,
       hs_gpa, profile_academic_period
FROM (
    SELECT DISTINCT ON (campus, person_uid) * FROM first_time_rows
    WHERE is_beginner ORDER BY profile_academic_period
) JOIN latest_real_school s USING (person_uid)
