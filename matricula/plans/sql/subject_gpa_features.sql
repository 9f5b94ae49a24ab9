-- The best GPA per main subject at each person's latest school.
-- Builds on: latest_school_by_date, transcript_values
SELECT person_uid,
       max(gpa_value) FILTER (subject = 'CORE') AS gpa_core,
       max(gpa_value) FILTER (subject = 'ENGL') AS gpa_engl,
       max(gpa_value) FILTER (subject = 'MATH') AS gpa_math,
       max(gpa_value) FILTER (subject = 'SCIE') AS gpa_scie,
       max(gpa_value) FILTER (subject = 'SOCS') AS gpa_socs,
       max(gpa_value) FILTER (subject = 'LANG') AS gpa_lang
FROM latest_school_by_date JOIN transcript_values USING (person_uid, institution)
GROUP BY person_uid
