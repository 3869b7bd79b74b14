WITH due AS (
    SELECT employee_id FROM imported_employees WHERE is_valid = 0
    EXCEPT SELECT employee_id FROM imported_attendances WHERE attendance_date >= '2024-04-01'
    EXCEPT SELECT employee_id FROM shifts WHERE attendance_date >= '2024-04-01'
),
owned AS (
    SELECT 'employees' AS table_name, employee_id AS owner FROM employees
    UNION ALL SELECT 'attendances', employee_id FROM attendances
    UNION ALL SELECT 'work_schedules', employee_id FROM work_schedules
    UNION ALL SELECT 'timecards', employee_id FROM timecards
    UNION ALL
    SELECT feed[:-2] || '_feed',
        if(line_no > 0, coalesce(if(id_a <> '', converted_key, NULL), trim(string_split(line_text, ',')[2], ' ')), NULL)
    FROM all_lines JOIN id_keys ON id_a = split_part(line_text, ',', 1)
)
SELECT table_name, employee_id, count(one) AS rows_before,
    count(one) FILTER (employee_id IS NULL) AS rows_after
FROM (
    SELECT table_name, employee_id, 1 AS one FROM owned LEFT JOIN due ON employee_id = owner
    UNION ALL
    SELECT unnest(['employees', 'attendances', 'work_schedules', 'timecards', 'employee_feed', 'attendance_feed']), NULL, NULL
)
GROUP BY table_name, employee_id
