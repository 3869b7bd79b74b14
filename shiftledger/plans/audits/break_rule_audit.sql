SELECT employee_id, attendance_date, working_minutes, breaking_minutes,
    if(working_minutes > 480, 60, 45) AS required_minutes,
    required_minutes::BIGINT - coalesce(breaking_minutes, 0) AS shortfall_minutes,
    CASE WHEN w.employee_id IS NULL THEN 'no_schedule'
         WHEN breaking_minutes IS NULL THEN 'no_break' ELSE 'too_short' END AS problem
FROM attendances
LEFT JOIN work_schedules w USING (employee_id, attendance_date)
WHERE working_minutes > 360 AND shortfall_minutes > 0
