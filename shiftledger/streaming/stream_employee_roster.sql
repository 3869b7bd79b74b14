SELECT employee_id, unnest(arg_max(v, load_no)), min(received_at) AS first_seen, max(received_at) AS last_seen,
    max(received_at) FILTER (is_valid = 1) AS last_active_at, count(*) AS line_count
FROM employee_lines
GROUP BY employee_id
