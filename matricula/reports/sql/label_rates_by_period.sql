-- Known and positive rows per period and label.
-- Builds on: first_term_labels
SELECT profile_academic_period, label_name, count(flag) AS known_rows,
       count(*) FILTER (flag = 1) AS positive_rows, avg(flag) AS positive_rate
FROM first_term_labels UNPIVOT INCLUDE NULLS (flag FOR label_name IN (COLUMNS('_ind$')))
GROUP BY ALL
