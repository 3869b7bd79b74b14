SELECT employee_id, date_trunc('month', attendance_date)::DATE AS month_start,
    e.employee_id IS NOT NULL AS known_employee, family_name, given_name, is_valid,
    count(*) AS recorded_days, count(*) FILTER (working_minutes > 0) AS worked_days,
    sum(coalesce(working_minutes, 0))::BIGINT AS working_minutes,
    sum(coalesce(absence_minutes, 0))::BIGINT AS absence_minutes,
    sum(coalesce(over_time_minutes, 0))::BIGINT AS over_time_minutes,
    sum(coalesce(midnight_working_minutes, 0))::BIGINT AS midnight_working_minutes,
    sum(coalesce(over_60_over_time_minutes, 0))::BIGINT AS over_60_over_time_minutes,
    sum(coalesce(breaking_minutes, 0))::BIGINT AS breaking_minutes
FROM imported_attendances
LEFT JOIN work_schedules USING (employee_id, attendance_date)
LEFT JOIN imported_employees e USING (employee_id)
GROUP BY ALL
