-- Every entrant with their raw person details and school context, where those exist.
-- Builds on: entrant_rows, school_context
SELECT * FROM entrant_rows
LEFT JOIN person_detail_pu USING (person_uid)
LEFT JOIN school_context USING (person_uid)
