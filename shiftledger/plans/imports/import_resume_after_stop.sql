WITH runs AS (
    SELECT delivery_id,
        if(row_number() OVER (ORDER BY received_at, delivery_id) <= count(*) OVER () // 2, 1, 2) AS run_no
    FROM valid_deliveries
)
SELECT a.* EXCLUDE (merge_result), run_no
FROM imported_attendances a
LEFT JOIN last_attendance_lines USING (employee_id, attendance_date)
LEFT JOIN runs USING (delivery_id)
