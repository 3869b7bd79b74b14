WITH active_months AS (SELECT DISTINCT employee_id, month_start FROM stored_attendances WHERE working_minutes > 0),
calendar AS (
    SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM active_months
),
people AS (
    SELECT c.month_start, employee_id, bool_or(a.month_start = c.month_start) AS is_active,
        bool_or(a.month_start + INTERVAL 1 MONTH = c.month_start) AS was_active,
        bool_or(a.month_start < c.month_start) AS was_seen
    FROM calendar c JOIN active_months a ON a.month_start <= c.month_start
    GROUP BY ALL
)
SELECT month_start, count(*) FILTER (is_active) AS active, count(*) FILTER (is_active AND NOT was_seen) AS started,
    count(*) FILTER (is_active AND was_seen AND NOT was_active) AS returned,
    count(*) FILTER (was_active AND NOT is_active) AS stopped
FROM people
GROUP BY ALL
