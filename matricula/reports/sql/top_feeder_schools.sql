-- The ten largest intakes of each period.
-- Builds on: cohort_school
SELECT profile_academic_period, institution,
       (rank() OVER (PARTITION BY profile_academic_period
                     ORDER BY entrants DESC, institution))::INT AS school_rank,
       entrants, entrants / sum(entrants) OVER (PARTITION BY profile_academic_period)
           AS entrant_share,
       (SELECT count(*) FROM cohort_school e
        WHERE e.institution = i.institution
          AND e.profile_academic_period < i.profile_academic_period
       ) AS earlier_entrants
FROM (SELECT profile_academic_period, institution, count(*) AS entrants FROM cohort_school
      GROUP BY ALL) i
QUALIFY school_rank <= 10
