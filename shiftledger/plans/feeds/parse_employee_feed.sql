SELECT delivery_id, line_no, nullif(f[1], '') AS employee_id_a, employee_id, family_name, given_name, is_valid
FROM employee_lines
