SELECT feed, true AS is_header, header AS line_text FROM layouts
UNION ALL
SELECT 'employees', false, array_to_string(fields, ',') FROM employee_exports WHERE state = 'stored'
UNION ALL
SELECT 'attendances', false, array_to_string(fields, ',') FROM attendance_exports
WHERE state = 'stored' AND attendance_date BETWEEN '2024-05-01' AND '2024-05-31'
