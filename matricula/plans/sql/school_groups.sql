-- The groups whose statistics a listed school may use. Clusters order as numbers.
SELECT * FROM (
    SELECT institution, 1 AS depth, 'school' AS group_level, institution AS group_code,
           0 AS group_number
    FROM institution
    UNION SELECT institution, 2, 'cluster', cluster::VARCHAR, cluster FROM high_school_clusters
    UNION SELECT institution, 3, 'nation', nation, 0 FROM institution
) SEMI JOIN institution USING (institution)
