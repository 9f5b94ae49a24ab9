-- The labels of this year's postings, and the rest of the labels of all grades.
-- Builds on: first_term_labels
WITH new_grades AS (
    SELECT * FROM frz_gpa_by_term WHERE posted_at >= TIMESTAMP '2024-01-01'
), added AS (
    WITH frz_gpa_by_term AS (FROM new_grades) FROM (${first_term_labels})
)
SELECT *, true AS from_update FROM added
UNION ALL
SELECT *, false FROM (FROM first_term_labels EXCEPT ALL FROM added)
