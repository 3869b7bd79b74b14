SELECT feed, window_start, count(*) AS line_count, count(reason) AS rejected_count,
    rejected_count / line_count AS reject_rate, 50 * rejected_count > line_count AS alert
FROM (
    SELECT feed, reason, date_trunc('week', received_at)::TIMESTAMP - to_days(unnest([0, 7])) AS window_start
    FROM checked_lines
)
GROUP BY feed, window_start
