WITH sent AS (
    SELECT 'employees' AS table_name, employee_id, NULL::DATE AS attendance_date, delivery_id, line_no
    FROM employee_lines
    UNION ALL
    SELECT 'attendances', employee_id, attendance_date, delivery_id, line_no FROM attendance_lines
),
written AS (
    SELECT table_name, employee_id, attendance_date,
        max(line_no) FILTER (is_newest) AS line_no, bool_and(is_newest) AS is_first
    FROM (
        SELECT *, delivery_id = (
            SELECT delivery_id FROM valid_deliveries ORDER BY received_at DESC, delivery_id DESC LIMIT 1
        ) AS is_newest
        FROM sent
    )
    GROUP BY ALL
)
SELECT r.table_name, r.employee_id, r.attendance_date, family_name, given_name, is_valid,
    attendance_type_code, working_minutes, absence_minutes, over_time_minutes, midnight_working_minutes,
    over_60_over_time_minutes, creation_date, last_update_date, line_no,
    is_first AND merge_result = 'inserted' AS inserted
FROM (
    SELECT 'employees' AS table_name, * FROM imported_employees
    UNION ALL BY NAME SELECT 'attendances' AS table_name, * FROM imported_attendances
) r
JOIN written w ON w.table_name = r.table_name AND w.employee_id = r.employee_id
    AND w.attendance_date IS NOT DISTINCT FROM r.attendance_date
WHERE line_no IS NOT NULL
