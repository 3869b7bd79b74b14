SELECT employee_id, date_trunc('month', attendance_date)::DATE AS month_start, count(*) AS compared_days,
    count(*) FILTER (c.start_minute > p.start_minute) AS late_days,
    count(*) FILTER (c.end_minute < p.end_minute) AS early_days,
    sum(greatest(c.start_minute - p.start_minute, 0))::BIGINT AS late_minutes,
    sum(greatest(p.end_minute - c.end_minute, 0))::BIGINT AS early_minutes,
    median(c.start_minute - p.start_minute) AS median_start_offset
FROM planned p JOIN clocked c USING (employee_id, attendance_date)
WHERE p.end_minute > p.start_minute AND c.end_minute > c.start_minute
GROUP BY ALL
