SELECT employee_id, attendance_date, month_start, attendance_type_code,
    row_number() OVER (stratum ORDER BY sha256(employee_id || '|' || strftime(attendance_date, '%Y-%m-%d')))::INT AS draw_no,
    count(*) OVER stratum AS stratum_rows, working_minutes, start_time, end_time
FROM stored_attendances LEFT JOIN timecards USING (employee_id, attendance_date)
WINDOW stratum AS (PARTITION BY month_start, attendance_type_code)
QUALIFY draw_no <= 20
