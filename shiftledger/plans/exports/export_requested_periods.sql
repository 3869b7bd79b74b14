WITH lines AS (
    SELECT request_id, feed, header AS line_text FROM export_requests JOIN layouts ON true
    UNION ALL
    SELECT request_id, 'employees', array_to_string(fields, ',')
    FROM export_requests JOIN employee_exports ON state = 'stored'
    UNION ALL
    SELECT request_id, 'attendances', array_to_string(fields, ',')
    FROM export_requests
    JOIN attendance_exports ON state = 'stored' AND attendance_date BETWEEN date_from AND date_to
)
SELECT request_id, feed, strftime(requested_at, '%Y%m%d%H%M') AS file_stamp,
    count(*) - 1 AS data_lines, sum(strlen(line_text) + 1)::BIGINT AS file_bytes
FROM lines JOIN export_requests USING (request_id)
GROUP BY ALL
