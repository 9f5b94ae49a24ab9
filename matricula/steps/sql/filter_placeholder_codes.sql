-- The education rows that name a real school.
SELECT * FROM previous_education WHERE institution NOT IN ('UNKHSC', 'UNKHS1', 'UNKHS2', 'UNKHS3')
