-- Everyone whom a person can reach through shared student numbers.
WITH RECURSIVE holders AS (
    SELECT DISTINCT person_uid, nullif(id, '') AS id FROM frz_gpa_by_term
    WHERE person_uid IS NOT NULL
), reach (person_uid, other) AS (
    SELECT person_uid, person_uid FROM holders
    UNION
    SELECT reach.person_uid, b.person_uid
    FROM reach JOIN holders a ON a.person_uid = reach.other JOIN holders b ON b.id = a.id
)
SELECT person_uid, min(other) AS group_uid, count(*) AS group_size FROM reach GROUP BY person_uid
