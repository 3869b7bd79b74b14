WITH months AS (
    SELECT employee_id, month_start, sum(greatest(coalesce(over_time_minutes, 0), 0))::BIGINT AS overtime
    FROM stored_attendances GROUP BY ALL
),
years AS (
    SELECT m.*, p.overtime AS past, date_diff('month', p.month_start, m.month_start) AS age
    FROM months m JOIN months p USING (employee_id) WHERE age BETWEEN 0 AND 11
)
SELECT employee_id, month_start, overtime AS over_time_minutes,
    greatest(sum(past) FILTER (age < 2) / 2, sum(past) FILTER (age < 3) / 3, sum(past) FILTER (age < 4) / 4,
             sum(past) FILTER (age < 5) / 5, sum(past) FILTER (age < 6) / 6) AS peak_average,
    sum(past)::BIGINT AS year_minutes, count(*) FILTER (past > 2700)::INT AS months_over_45
FROM years
GROUP BY employee_id, month_start, overtime
HAVING overtime > 2700 OR peak_average > 4800
