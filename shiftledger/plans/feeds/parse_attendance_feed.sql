SELECT delivery_id, line_no, employee_id, attendance_date, attendance_type_code, scheduled_start_time,
    scheduled_end_time, start_time, end_time, working_minutes, breaking_minutes, absence_minutes,
    over_time_minutes, midnight_working_minutes, over_60_over_time_minutes
FROM attendance_lines
