WITH winners AS (
    SELECT employee_id, attendance_date, min(received_at) AS first_at, max(received_at) AS last_at,
        arg_max({
            'scheduled_start_time': scheduled_start_time, 'scheduled_end_time': scheduled_end_time,
            'breaking_minutes': breaking_minutes}, load_no) AS v
    FROM attendance_lines WHERE coalesce(scheduled_start_time, scheduled_end_time) IS NOT NULL
    GROUP BY ALL
)
SELECT employee_id, attendance_date, unnest(v),
    if(s.employee_id IS NULL, first_at, creation_date) AS creation_date, last_at AS last_update_date,
    CASE WHEN s.employee_id IS NULL THEN 'inserted'
         WHEN v IS DISTINCT FROM {
             'scheduled_start_time': s.scheduled_start_time, 'scheduled_end_time': s.scheduled_end_time,
             'breaking_minutes': s.breaking_minutes}
             THEN 'changed'
         ELSE 'unchanged' END AS merge_result
FROM winners LEFT JOIN work_schedules s USING (employee_id, attendance_date)
UNION ALL
SELECT *, 'untouched' FROM work_schedules ANTI JOIN winners USING (employee_id, attendance_date)
