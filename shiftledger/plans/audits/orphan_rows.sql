SELECT finding, employee_id, count(*) AS row_count, min(attendance_date) AS first_date, max(attendance_date) AS last_date
FROM (
    SELECT 'attendance_without_employee' AS finding, employee_id, attendance_date
    FROM attendances ANTI JOIN employees USING (employee_id)
    UNION ALL
    SELECT 'schedule_without_employee', employee_id, attendance_date
    FROM work_schedules ANTI JOIN employees USING (employee_id)
    UNION ALL
    SELECT 'timecard_without_employee', employee_id, attendance_date
    FROM timecards ANTI JOIN employees USING (employee_id)
    UNION ALL
    SELECT 'schedule_without_attendance', employee_id, attendance_date
    FROM work_schedules ANTI JOIN attendances USING (employee_id, attendance_date)
    UNION ALL
    SELECT 'timecard_without_attendance', employee_id, attendance_date
    FROM timecards ANTI JOIN attendances USING (employee_id, attendance_date)
    UNION ALL
    SELECT 'employee_without_attendance', employee_id, NULL FROM employees ANTI JOIN attendances USING (employee_id)
)
GROUP BY ALL
