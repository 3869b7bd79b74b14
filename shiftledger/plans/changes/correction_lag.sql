WITH states AS (
    SELECT employee_id, attendance_date, v, 0 AS load_no, NULL::TIMESTAMP AS received_at FROM stored_attendances
    UNION ALL
    SELECT employee_id, attendance_date, arg_max(v, load_no), max(load_no), received_at
    FROM attendance_lines GROUP BY employee_id, attendance_date, delivery_id, received_at
),
changes AS (
    SELECT * FROM states
    QUALIFY v IS DISTINCT FROM lag(v) OVER (PARTITION BY employee_id, attendance_date ORDER BY load_no)
),
records AS (
    SELECT date_trunc('month', attendance_date)::DATE AS month_start,
        (max(received_at)::DATE - attendance_date)::INT AS lag_days, count(*) AS change_count
    FROM changes WHERE load_no > 0 GROUP BY employee_id, attendance_date
)
SELECT month_start, lag_days, count(*) AS record_count, sum(change_count)::BIGINT AS change_count,
    max(settled) AS settled_share
FROM (SELECT *, cume_dist() OVER (PARTITION BY month_start ORDER BY lag_days) AS settled FROM records)
GROUP BY ALL
