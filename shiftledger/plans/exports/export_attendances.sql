SELECT true AS is_header, header AS line_text FROM layouts WHERE feed = 'attendances'
UNION ALL
SELECT false, array_to_string(fields, ',') FROM attendance_exports WHERE state = 'stored'
