WITH new_employees AS (
    SELECT arg_min(delivery_id, load_no) AS delivery_id
    FROM employee_lines ANTI JOIN employees USING (employee_id) GROUP BY employee_id
),
new_days AS (
    SELECT arg_min(delivery_id, load_no) AS delivery_id
    FROM attendance_lines ANTI JOIN attendances USING (employee_id, attendance_date)
    GROUP BY employee_id, attendance_date
),
report AS (
    SELECT d.delivery_id, d.received_at,
        CASE WHEN e.status = 'missing' THEN 'NO_EMPLOYEE_FILE'
             WHEN e.status <> 'ok' THEN 'BAD_EMPLOYEE_HEADER'
             WHEN a.status = 'missing' THEN 'NO_ATTENDANCE_FILE'
             WHEN a.status <> 'ok' THEN 'BAD_ATTENDANCE_HEADER'
             ELSE 'COMMITTED' END AS status,
        (SELECT count(*) FROM checked_lines WHERE delivery_id = d.delivery_id AND feed = 'employees') AS employee_lines,
        (SELECT count(*) FROM checked_lines WHERE delivery_id = d.delivery_id AND feed = 'attendances') AS attendance_lines,
        (SELECT count(reason) FROM checked_lines WHERE delivery_id = d.delivery_id) AS rejected_lines,
        (SELECT count(*) FROM new_employees WHERE delivery_id = d.delivery_id) AS employees_inserted,
        (SELECT count(*) FROM new_days WHERE delivery_id = d.delivery_id) AS attendances_inserted
    FROM deliveries d
    JOIN file_statuses e ON e.delivery_id = d.delivery_id AND e.feed = 'employees'
    JOIN file_statuses a ON a.delivery_id = d.delivery_id AND a.feed = 'attendances'
)
SELECT delivery_id, status,
    CASE status WHEN 'BAD_EMPLOYEE_HEADER' THEN -20001 WHEN 'BAD_ATTENDANCE_HEADER' THEN -20002 END AS error_code,
    employee_lines, attendance_lines, rejected_lines, employees_inserted, attendances_inserted,
    (SELECT count(*) FROM employees) + sum(employees_inserted) OVER so_far::BIGINT AS employees_after,
    (SELECT count(*) FROM attendances) + sum(attendances_inserted) OVER so_far::BIGINT AS attendances_after
FROM report
WINDOW so_far AS (ORDER BY received_at, delivery_id)
