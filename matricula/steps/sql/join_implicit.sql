-- The core transcript rows that agree with a person's latest school in person and school.
-- Builds on: latest_school_by_date
SELECT * FROM secondary_school_subject
SEMI JOIN latest_school_by_date USING (person_uid, institution)
WHERE subject = 'CORE'
