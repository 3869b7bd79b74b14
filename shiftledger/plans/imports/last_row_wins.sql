SELECT DISTINCT ON (table_name, employee_id, attendance_date)
    table_name, employee_id, attendance_date, delivery_id, line_no
FROM (
    SELECT 'employees' AS table_name, * EXCLUDE (v) FROM employee_lines
    UNION ALL BY NAME
    SELECT 'attendances' AS table_name, * FROM attendance_lines
    UNION ALL BY NAME
    SELECT 'work_schedules' AS table_name, * FROM attendance_lines
    WHERE coalesce(scheduled_start_time, scheduled_end_time) IS NOT NULL
    UNION ALL BY NAME
    SELECT 'timecards' AS table_name, * FROM attendance_lines WHERE coalesce(start_time, end_time) IS NOT NULL
)
ORDER BY load_no DESC
