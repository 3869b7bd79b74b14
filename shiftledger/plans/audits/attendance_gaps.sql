WITH gaps AS (
    SELECT employee_id, attendance_date + 1 AS gap_start,
        lead(attendance_date) OVER (PARTITION BY employee_id ORDER BY attendance_date) - 1 AS gap_end
    FROM attendances QUALIFY gap_end >= gap_start
)
SELECT * FROM (
    SELECT *, (gap_end - gap_start + 1)::INT AS gap_days,
        (SELECT count(*) FROM work_schedules
         WHERE employee_id = g.employee_id AND attendance_date BETWEEN gap_start AND gap_end) AS scheduled_days,
        (SELECT count(*) FROM timecards
         WHERE employee_id = g.employee_id AND attendance_date BETWEEN gap_start AND gap_end) AS clocked_days
    FROM gaps g
)
WHERE gap_days >= 7 OR scheduled_days + clocked_days > 0
