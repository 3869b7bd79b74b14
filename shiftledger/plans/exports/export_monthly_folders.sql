SELECT date_trunc('month', attendance_date)::DATE AS month_start, array_to_string(fields, ',') AS line_text
FROM attendance_exports WHERE state = 'stored'
