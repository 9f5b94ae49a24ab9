-- Every term GPA with the period in which it was posted; null between periods.
SELECT person_uid, academic_period, posted_at::DATE AS posted_day,
       (SELECT max(c.academic_period) FROM academic_calendar c
        WHERE posted_at::DATE BETWEEN start_date AND end_date) AS posted_period
FROM frz_gpa_by_term
