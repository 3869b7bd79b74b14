SELECT true AS is_header, header AS line_text FROM layouts WHERE feed = 'employees'
UNION ALL
SELECT false, array_to_string(fields, ',') FROM employee_exports WHERE state = 'stored'
