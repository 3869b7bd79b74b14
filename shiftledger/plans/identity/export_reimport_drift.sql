SELECT employee_id, nullif(id_a, '') AS exported_id, converted_key AS reimported_id,
    CASE WHEN converted_key IS NULL THEN 'rejected' WHEN converted_key = employee_id THEN 'same'
         WHEN converted_key IN (SELECT employee_id FROM employees) THEN 'overwrites_other'
         ELSE 'creates_duplicate' END AS outcome,
    contains(concat(family_name, given_name), chr(9)) AS names_altered,
    (SELECT count(*) FROM attendances WHERE employee_id = e.employee_id) AS attendance_rows,
    (SELECT count(start_minute) + count(end_minute)
     FROM shifts s JOIN attendances USING (employee_id, attendance_date)
     WHERE s.employee_id = e.employee_id) AS times_lost
FROM employees e JOIN id_keys ON id_a = regexp_replace(employee_id, '^H?0*', '')
