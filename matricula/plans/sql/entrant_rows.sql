-- Person and period of the main campus's entrants, repeats included.
-- Builds on: first_time_rows
SELECT person_uid, profile_academic_period FROM first_time_rows WHERE campus = 'PWL'
