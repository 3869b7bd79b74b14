WITH undone AS (SELECT delivery_id FROM attendance_lines GROUP BY ALL ORDER BY count(*) DESC, delivery_id LIMIT 1),
without_it AS (
    SELECT DISTINCT ON (employee_id, attendance_date) *
    FROM (
        SELECT employee_id, attendance_date, v, delivery_id, load_no
        FROM attendance_lines ANTI JOIN undone USING (delivery_id)
        UNION ALL
        SELECT employee_id, attendance_date, v, NULL, 0 FROM stored_attendances
    )
    ORDER BY load_no DESC
)
SELECT employee_id, attendance_date, if(w.load_no IS NULL, 'delete', 'restore') AS repair, unnest(w.v),
    w.delivery_id AS source_delivery_id
FROM last_attendance_lines l LEFT JOIN without_it w USING (employee_id, attendance_date)
WHERE l.v IS DISTINCT FROM w.v
