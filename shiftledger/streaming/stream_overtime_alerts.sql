SELECT employee_id, month_start, max(so_far) AS over_time_minutes, count(*) AS day_count,
    min(attendance_date) FILTER (so_far > 3600) AS crossed_on
FROM (
    SELECT employee_id, attendance_date, date_trunc('month', attendance_date)::DATE AS month_start,
        sum(greatest(over_time_minutes, 0))
            OVER (PARTITION BY employee_id, month_start ORDER BY attendance_date)::BIGINT AS so_far
    FROM last_attendance_lines
)
GROUP BY employee_id, month_start
HAVING max(so_far) > 3600
