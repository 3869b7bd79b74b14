SELECT employee_id, attendance_date,
    CASE WHEN c.kind IS NULL THEN 'no_timecard' WHEN p.kind IS NULL THEN 'no_schedule'
         WHEN c.start_minute > p.start_minute THEN 'late_start' END AS finding,
    scheduled_start_time, start_time, c.start_minute - p.start_minute AS late_minutes
FROM planned p
FULL JOIN clocked c USING (employee_id, attendance_date)
LEFT JOIN work_schedules USING (employee_id, attendance_date)
LEFT JOIN timecards USING (employee_id, attendance_date)
WHERE finding IS NOT NULL
