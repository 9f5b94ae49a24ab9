-- The calendar periods that enclose each registration date.
SELECT person_uid, r.academic_period, course_identification, registered_on, matches.*
FROM course_base r, LATERAL (
    SELECT max(c.academic_period) AS registered_period,
           count(DISTINCT c.academic_period)::INT AS matching_periods
    FROM academic_calendar c
    WHERE registered_on BETWEEN start_date AND end_date
) matches
