SELECT 'attendances' AS target_table, delivery_id, line_no, employee_id, attendance_date, unnest(v)
FROM attendance_lines
UNION ALL BY NAME
SELECT 'work_schedules' AS target_table, delivery_id, line_no, employee_id, attendance_date,
    scheduled_start_time, scheduled_end_time, breaking_minutes
FROM attendance_lines WHERE coalesce(scheduled_start_time, scheduled_end_time) IS NOT NULL
UNION ALL BY NAME
SELECT 'timecards' AS target_table, delivery_id, line_no, employee_id, attendance_date, start_time, end_time
FROM attendance_lines WHERE coalesce(start_time, end_time) IS NOT NULL
