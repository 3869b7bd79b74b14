SELECT * FROM (
    SELECT employee_id, attendance_date,
        unnest(['attendance_type_code', 'working_minutes', 'absence_minutes', 'over_time_minutes',
                'midnight_working_minutes', 'over_60_over_time_minutes']) AS column_name,
        unnest([s.attendance_type_code] || [s.working_minutes, s.absence_minutes, s.over_time_minutes,
                s.midnight_working_minutes, s.over_60_over_time_minutes]::VARCHAR[]) AS old_value,
        unnest([l.attendance_type_code] || [l.working_minutes, l.absence_minutes, l.over_time_minutes,
                l.midnight_working_minutes, l.over_60_over_time_minutes]::VARCHAR[]) AS new_value,
        delivery_id, line_no
    FROM attendances s JOIN last_attendance_lines l USING (employee_id, attendance_date)
)
WHERE old_value IS DISTINCT FROM new_value
