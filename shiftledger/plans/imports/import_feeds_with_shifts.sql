WITH schedules AS (
    SELECT DISTINCT ON (employee_id, attendance_date)
        employee_id, attendance_date, scheduled_start_time, scheduled_end_time, breaking_minutes
    FROM (
        SELECT *, 0 AS load_no FROM work_schedules
        UNION ALL BY NAME
        SELECT * FROM attendance_lines WHERE coalesce(scheduled_start_time, scheduled_end_time) IS NOT NULL
    )
    ORDER BY load_no DESC
),
cards AS (
    SELECT DISTINCT ON (employee_id, attendance_date) employee_id, attendance_date, start_time, end_time
    FROM (
        SELECT *, 0 AS load_no FROM timecards
        UNION ALL BY NAME
        SELECT * FROM attendance_lines WHERE coalesce(start_time, end_time) IS NOT NULL
    )
    ORDER BY load_no DESC
)
SELECT employee_id, attendance_date, attendance_type_code, scheduled_start_time, scheduled_end_time,
    start_time, end_time, working_minutes, breaking_minutes, absence_minutes, over_time_minutes,
    midnight_working_minutes, over_60_over_time_minutes,
    a.employee_id IS NOT NULL AS has_attendance, s.employee_id IS NOT NULL AS has_schedule,
    c.employee_id IS NOT NULL AS has_timecard
FROM imported_attendances a
FULL JOIN schedules s USING (employee_id, attendance_date)
FULL JOIN cards c USING (employee_id, attendance_date)
