SELECT employee_id, attendance_date, count(*) AS open_lines, arg_max(r.delivery_id, r.load_no) AS delivery_id,
    arg_max(r.line_no, r.load_no) AS line_no, arg_max(reason, r.load_no) AS reason,
    if(count(merge_result) > 0, 'stale', 'missing') AS impact
FROM checked_lines r
LEFT JOIN last_attendance_lines l USING (employee_id, attendance_date)
LEFT JOIN imported_attendances USING (employee_id, attendance_date)
WHERE feed = 'attendances' AND reason IS NOT NULL AND r.f[1] <> ''
    AND employee_id IS NOT NULL AND attendance_date IS NOT NULL AND r.load_no > coalesce(l.load_no, 0)
GROUP BY employee_id, attendance_date
