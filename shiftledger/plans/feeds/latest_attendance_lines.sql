SELECT employee_id, attendance_date, arg_max(delivery_id, load_no) AS delivery_id,
    arg_max(line_no, load_no) AS line_no, arg_max(line_text, load_no) AS line_text,
    count(*) AS line_count, count(DISTINCT delivery_id) AS delivery_count
FROM attendance_lines
GROUP BY employee_id, attendance_date
