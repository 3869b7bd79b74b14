SELECT slot_time, count(*) FILTER (is_planned) AS planned, count(*) FILTER (is_present) AS present,
    count(*) FILTER (is_planned AND is_present) AS planned_and_present
FROM (
    SELECT attendance_date + to_minutes(m) AS slot_time, employee_id,
        bool_or(kind = 'planned') AS is_planned, bool_or(kind = 'clocked') AS is_present
    FROM shifts JOIN range(0, 6000, 30) slots(m) ON m >= start_minute AND m < end_minute
    GROUP BY ALL
)
GROUP BY ALL
