WITH freshest AS (
    SELECT DISTINCT ON (employee_id, attendance_date) * FROM attendance_lines
    WHERE extracted_at IS NOT NULL ORDER BY extracted_at DESC, load_no DESC
)
SELECT employee_id, attendance_date,
    w.delivery_id AS winner_delivery_id, w.line_no AS winner_line_no, w.working_minutes AS winner_working_minutes,
    r.delivery_id AS freshest_delivery_id, r.line_no AS freshest_line_no, r.working_minutes AS freshest_working_minutes
FROM last_attendance_lines w JOIN freshest r USING (employee_id, attendance_date)
WHERE w.extracted_at < r.extracted_at AND w.v IS DISTINCT FROM r.v
