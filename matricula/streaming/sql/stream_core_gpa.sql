-- The best core GPA at each person's latest school, and the rows it was chosen from.
-- Builds on: latest_school_by_date, transcript_values
SELECT person_uid, max(gpa_value) AS hs_core_gpa, count(*) AS core_rows
FROM latest_school_by_date JOIN transcript_values USING (person_uid, institution)
WHERE subject = 'CORE'
GROUP BY person_uid
