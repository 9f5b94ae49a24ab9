-- Each course and period against the course's earlier rows.
SELECT o.*, count(DISTINCT person_uid) AS prior_students, count(grade_points) AS prior_grades,
       sum(grade_points)::DOUBLE / count(grade_points) AS prior_mean
FROM (SELECT DISTINCT course_identification, academic_period FROM course_base) o
LEFT JOIN course_base e
  ON e.course_identification = o.course_identification AND e.academic_period < o.academic_period
WHERE o.course_identification IS NOT NULL AND o.academic_period IS NOT NULL
GROUP BY ALL
