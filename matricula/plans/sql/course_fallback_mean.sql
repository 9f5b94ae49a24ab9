-- Each registration with the narrowest of its three groups that has enough earlier students.
WITH members AS (
    SELECT *, unnest([1, 2, 3]) AS depth, unnest(['course', 'faculty', 'all']) AS group_level,
           unnest([course_identification, course_identification[1:4], '']) AS code
    FROM course_base
    WHERE person_uid IS NOT NULL AND academic_period IS NOT NULL
      AND course_identification IS NOT NULL
), qualified AS (
    SELECT depth, code, m.academic_period, group_level,
           count(DISTINCT person_uid) AS prior_students,
           sum(grade_points)::DOUBLE / count(grade_points) AS prior_mean
    FROM (SELECT DISTINCT depth, code, academic_period FROM members) m
    JOIN members e USING (depth, code)
    WHERE e.academic_period < m.academic_period
    GROUP BY ALL
    HAVING prior_students > 25 AND prior_mean IS NOT NULL
)
SELECT DISTINCT ON (person_uid, academic_period, course_identification)
       person_uid, academic_period, course_identification, q.group_level, prior_students, prior_mean
FROM members LEFT JOIN qualified q USING (depth, code, academic_period)
ORDER BY q.depth NULLS LAST
