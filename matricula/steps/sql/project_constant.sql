-- The person details, each with a weight of 1 for a pivot to sum.
SELECT *, 1 AS weight FROM person_detail_pu
