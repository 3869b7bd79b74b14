SELECT employee_id, attendance_date, night_minutes,
    greatest(night_minutes - greatest(coalesce(breaking_minutes, 0), 0), 0) AS lowest_minutes,
    coalesce(midnight_working_minutes, 0) AS recorded_minutes,
    CASE WHEN recorded_minutes < lowest_minutes THEN 'too_low'
         WHEN recorded_minutes > night_minutes THEN 'too_high' END AS finding
FROM (
    SELECT *, len([m FOR m IN range(start_minute, end_minute) IF m % 1440 NOT BETWEEN 300 AND 1319])::INT AS night_minutes
    FROM clocked WHERE end_minute > start_minute
)
JOIN attendances USING (employee_id, attendance_date)
LEFT JOIN work_schedules USING (employee_id, attendance_date)
WHERE finding IS NOT NULL
