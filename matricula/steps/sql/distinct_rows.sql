-- The person details without their repeated rows.
SELECT DISTINCT * FROM person_detail_pu
