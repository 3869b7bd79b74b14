WITH calendar AS (
    SELECT employee_id, month_start,
        unnest(generate_series(month_start, last_day(month_start), INTERVAL 1 DAY))::DATE AS attendance_date
    FROM (SELECT DISTINCT employee_id, month_start FROM stored_attendances)
),
days AS (SELECT *, 1 AS recorded FROM attendances LEFT JOIN timecards USING (employee_id, attendance_date))
SELECT employee_id, month_start, count(recorded) AS recorded_days,
    list(attendance_type_code ORDER BY attendance_date) AS type_codes,
    list(working_minutes ORDER BY attendance_date) AS working_minutes,
    list(start_time ORDER BY attendance_date) AS start_times,
    list(end_time ORDER BY attendance_date) AS end_times
FROM calendar LEFT JOIN days USING (employee_id, attendance_date)
GROUP BY ALL
