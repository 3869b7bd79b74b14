SELECT month_start, employee_id, rank() OVER (one_month ORDER BY overtime DESC)::INT AS overtime_rank,
    overtime AS over_time_minutes, overtime / sum(overtime) OVER one_month AS month_share, family_name, given_name
FROM (
    SELECT employee_id, month_start, sum(over_time_minutes)::BIGINT AS overtime
    FROM stored_attendances WHERE over_time_minutes > 0 GROUP BY ALL
)
LEFT JOIN employees USING (employee_id)
WINDOW one_month AS (PARTITION BY month_start)
QUALIFY overtime_rank <= 10
