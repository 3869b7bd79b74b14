SELECT delivery_id, line_no, f[1] AS employee_id_a, line_text
FROM split_lines WHERE feed = 'attendances' AND f[1] <> ''
