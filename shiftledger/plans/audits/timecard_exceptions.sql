SELECT employee_id, attendance_date,
    CASE WHEN start_time IS NULL THEN 'missing_start'
         WHEN end_time IS NULL THEN 'missing_end'
         WHEN start_minute IS NULL OR end_minute IS NULL THEN 'unreadable'
         WHEN end_minute <= start_minute THEN 'not_after_start'
         WHEN end_minute - start_minute > 960 THEN 'too_long'
         WHEN (working_minutes > 0) IS NOT TRUE THEN 'no_work_recorded' END AS problem,
    start_time, end_time, if(end_minute > start_minute, end_minute - start_minute, NULL) AS span_minutes,
    working_minutes
FROM timecards
JOIN clocked USING (employee_id, attendance_date)
LEFT JOIN attendances USING (employee_id, attendance_date)
WHERE problem IS NOT NULL
