-- The value of every distinct hand-typed GPA; null where the text is unreadable.
SELECT gpa_text,
       CASE WHEN regexp_full_match(bare, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(bare AS DECIMAL(18, 6)) END AS gpa_value
FROM (
    SELECT gpa_text,
           trim(gpa_text, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS bare
    FROM (SELECT school_gpa AS gpa_text FROM previous_education
          UNION SELECT gpa FROM secondary_school_subject)
)
