-- Every listed school in every period of the calendar.
SELECT school AS institution,
       unnest((SELECT list_distinct(list(academic_period))
               FROM academic_calendar)) AS academic_period
FROM (SELECT DISTINCT i.institution AS school FROM institution i)
WHERE school IS NOT NULL
