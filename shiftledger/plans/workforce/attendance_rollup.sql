SELECT ['month_type', 'month', 'type', 'total'][grouping(month_start, attendance_type_code) + 1] AS grain,
    month_start, attendance_type_code, count(*) AS day_count, count(DISTINCT employee_id) AS employee_count,
    coalesce(sum(COLUMNS('_minutes$')), 0)::BIGINT
FROM stored_attendances
GROUP BY CUBE (month_start, attendance_type_code)
