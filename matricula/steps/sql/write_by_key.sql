-- The person details, stored by person so that joins and groups by person need no shuffle.
SELECT * FROM person_detail_pu
