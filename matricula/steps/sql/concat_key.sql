-- The label key of every term GPA: student number and period, or null if either is missing.
SELECT id, academic_period, id || academic_period AS pk1 FROM frz_gpa_by_term
