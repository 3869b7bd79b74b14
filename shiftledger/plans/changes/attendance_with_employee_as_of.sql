WITH days AS (
    SELECT a.employee_id, a.attendance_date, a.working_minutes,
        arg_max(l.v, load_no) AS v, arg_max(l.delivery_id, load_no) AS delivery_id
    FROM imported_attendances a
    LEFT JOIN employee_lines l ON l.employee_id = a.employee_id AND l.received_at::DATE <= a.attendance_date
    GROUP BY ALL
)
SELECT employee_id, attendance_date, working_minutes,
    unnest(coalesce(v, {'family_name': e.family_name, 'given_name': e.given_name, 'is_valid': e.is_valid})),
    CASE WHEN delivery_id IS NOT NULL THEN 'feed' WHEN e.employee_id IS NOT NULL THEN 'stored'
         ELSE 'unknown' END AS origin,
    delivery_id
FROM days LEFT JOIN employees e USING (employee_id)
