SELECT employee_id, family_name, given_name, count(*) AS suspect_days, min(attendance_date) AS first_date,
    max(attendance_date) AS last_date, sum(working_minutes)::BIGINT AS working_minutes
FROM employees e JOIN attendances USING (employee_id)
WHERE is_valid = 0 AND working_minutes > 0 AND (attendance_date > e.last_update_date::DATE) IS NOT FALSE
GROUP BY ALL
