-- Per attribute and category: distinct records, and the persons with and without one.
WITH records AS (SELECT DISTINCT * FROM person_detail_pu WHERE person_uid IS NOT NULL)
SELECT attribute, category, count(*) AS total, count(DISTINCT person_uid) AS persons_with,
       (SELECT count(DISTINCT person_uid) FROM records) - persons_with AS persons_without
FROM records UNPIVOT (category FOR attribute IN (citizenship_ind, gender, reporting_ethnicity_code))
GROUP BY attribute, category
