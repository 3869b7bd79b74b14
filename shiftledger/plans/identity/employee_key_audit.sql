SELECT employee_id,
    CASE WHEN employee_id = 'H' THEN 'blank'
         WHEN regexp_full_match(employee_id, 'H[0-9]{7}') THEN 'wrong_check_digit' ELSE 'other_form' END AS problem,
    if(problem = 'wrong_check_digit', converted_key, NULL) AS corrected_id,
    employee_id IN (SELECT employee_id FROM employees) AS in_master,
    (SELECT count(*) FROM attendances WHERE employee_id = k.employee_id) AS attendance_rows,
    (SELECT count(*) FROM work_schedules WHERE employee_id = k.employee_id) AS schedule_rows,
    (SELECT count(*) FROM timecards WHERE employee_id = k.employee_id) AS timecard_rows
FROM stored_keys k JOIN id_keys ON id_a = employee_id[2:7]
WHERE employee_id IS DISTINCT FROM corrected_id
