SELECT *, date_diff('minute', previous_end, shift_start)::INT AS rest_minutes
FROM (
    SELECT employee_id, attendance_date, attendance_date + to_minutes(start_minute) AS shift_start,
        max(attendance_date + to_minutes(end_minute)) OVER (
            PARTITION BY employee_id ORDER BY shift_start, attendance_date
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_end
    FROM clocked WHERE end_minute > start_minute
)
WHERE date_diff('minute', previous_end, shift_start) < 660
