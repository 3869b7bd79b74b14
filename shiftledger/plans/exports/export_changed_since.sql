SELECT feed, employee_id, attendance_date, changed_at, array_to_string(fields, ',') AS line_text
FROM (
    SELECT 'employees' AS feed, * FROM employee_exports
    UNION ALL BY NAME
    SELECT 'attendances' AS feed, * FROM attendance_exports
)
WHERE state = 'stored' AND changed_at > TIMESTAMP '2024-05-20 00:00:00'
