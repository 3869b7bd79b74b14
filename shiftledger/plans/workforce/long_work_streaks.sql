SELECT employee_id, min(attendance_date) AS first_date, max(attendance_date) AS last_date, count(*)::INT AS day_count,
    sum(working_minutes)::BIGINT AS working_minutes, sum(coalesce(over_time_minutes, 0))::BIGINT AS over_time_minutes
FROM (
    SELECT *, attendance_date - row_number() OVER (PARTITION BY employee_id ORDER BY attendance_date)::INT AS streak
    FROM attendances WHERE working_minutes > 0
)
GROUP BY employee_id, streak
HAVING day_count >= 7
