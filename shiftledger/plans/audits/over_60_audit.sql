SELECT employee_id, attendance_date, month_to_date,
    least(greatest(month_to_date - 3600, 0), overtime)::INT AS expected_minutes,
    coalesce(over_60_over_time_minutes, 0) AS recorded_minutes
FROM (
    SELECT *, greatest(coalesce(over_time_minutes, 0), 0) AS overtime,
        sum(overtime) OVER (PARTITION BY employee_id, month_start ORDER BY attendance_date)::BIGINT AS month_to_date
    FROM stored_attendances
)
WHERE expected_minutes <> recorded_minutes
