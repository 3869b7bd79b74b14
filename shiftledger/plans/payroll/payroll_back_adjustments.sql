WITH closed AS (
    SELECT employee_id, attendance_date, unnest(arg_max(v, load_no))
    FROM (
        SELECT employee_id, attendance_date, v, load_no FROM attendance_lines
        WHERE received_at < date_trunc('month', attendance_date) + INTERVAL 1 MONTH + INTERVAL 4 DAY
        UNION ALL
        SELECT employee_id, attendance_date, v, 0 FROM stored_attendances
    )
    GROUP BY employee_id, attendance_date
),
adjustments AS (
    SELECT employee_id, date_trunc('month', attendance_date)::DATE AS month_start, sum(side)::BIGINT AS days_added,
        sum(side * coalesce(COLUMNS('_minutes$'), 0))::BIGINT
    FROM (
        SELECT 1::BIGINT AS side, * FROM imported_attendances
        UNION ALL BY NAME
        SELECT -1 AS side, * FROM closed
    )
    GROUP BY employee_id, month_start
)
SELECT * FROM adjustments
WHERE [days_added, working_minutes, absence_minutes, over_time_minutes, midnight_working_minutes,
       over_60_over_time_minutes] <> [0, 0, 0, 0, 0, 0]
