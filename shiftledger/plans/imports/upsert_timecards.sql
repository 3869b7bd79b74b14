WITH winners AS (
    SELECT employee_id, attendance_date, min(received_at) AS first_at, max(received_at) AS last_at,
        arg_max({'start_time': start_time, 'end_time': end_time}, load_no) AS v
    FROM attendance_lines WHERE coalesce(start_time, end_time) IS NOT NULL
    GROUP BY ALL
)
SELECT employee_id, attendance_date, unnest(v),
    if(s.employee_id IS NULL, first_at, creation_date) AS creation_date, last_at AS last_update_date,
    CASE WHEN s.employee_id IS NULL THEN 'inserted'
         WHEN v IS DISTINCT FROM {'start_time': s.start_time, 'end_time': s.end_time} THEN 'changed'
         ELSE 'unchanged' END AS merge_result
FROM winners LEFT JOIN timecards s USING (employee_id, attendance_date)
UNION ALL
SELECT *, 'untouched' FROM timecards ANTI JOIN winners USING (employee_id, attendance_date)
