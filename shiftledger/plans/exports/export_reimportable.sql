WITH sender_ids AS (
    SELECT employee_id,
        if(regexp_full_match(employee_id, 'H[0-9]{7}') AND converted_key = employee_id,
           TRY_CAST(id_a AS INT)::VARCHAR, employee_id) AS sender_id
    FROM stored_keys JOIN id_keys ON id_a = employee_id[2:7]
)
SELECT 'employees' AS feed, array_to_string([sender_id] || fields[2:], ',') AS line_text
FROM employee_exports JOIN sender_ids USING (employee_id) WHERE state = 'stored'
UNION ALL
SELECT 'attendances', array_to_string(
    [sender_id] || fields[2:4]
    || [coalesce(m::VARCHAR, '') FOR m IN [p.start_minute, p.end_minute, c.start_minute, c.end_minute]]
    || fields[9:], ',')
FROM attendance_exports
JOIN sender_ids USING (employee_id)
LEFT JOIN planned p USING (employee_id, attendance_date)
LEFT JOIN clocked c USING (employee_id, attendance_date)
WHERE state = 'stored' AND attendance_date BETWEEN '2024-05-01' AND '2024-05-31'
