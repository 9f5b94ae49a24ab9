-- Registrations with the aid of their year, matched on digits of period and aid year.
SELECT r.person_uid, academic_period, course_identification, aid_year, aid_amount
FROM course_base r
LEFT JOIN aid_features a ON a.person_uid = r.person_uid AND aid_year[3:4] = academic_period[3:4]
