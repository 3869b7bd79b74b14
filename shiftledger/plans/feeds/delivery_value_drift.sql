WITH days AS (
    SELECT delivery_id, unnest(arg_max(v, line_no)) FROM attendance_lines
    GROUP BY delivery_id, employee_id, attendance_date
    UNION ALL
    SELECT NULL, unnest(v) FROM stored_attendances
),
measures(nth, measure) AS (
    VALUES (1, 'working_minutes'), (2, 'absence_minutes'), (3, 'over_time_minutes'),
        (4, 'midnight_working_minutes'), (5, 'over_60_over_time_minutes'), (6, 'attendance_type_code')
),
counted AS (
    SELECT delivery_id, measure, if(nth = 6, attendance_type_code, NULL) AS code,
        coalesce([working_minutes, absence_minutes, over_time_minutes, midnight_working_minutes,
                  over_60_over_time_minutes][nth], 0) AS minutes,
        count(*) AS n
    FROM days JOIN measures ON true
    GROUP BY ALL
),
sides AS (
    SELECT d.delivery_id, measure, code, minutes,
        sum(if(c.delivery_id IS NULL, 0, n)) AS sent, sum(if(c.delivery_id IS NULL, n, 0)) AS kept
    FROM valid_deliveries d JOIN counted c ON coalesce(c.delivery_id, d.delivery_id) = d.delivery_id
    GROUP BY ALL
),
compared AS (
    SELECT *,
        abs(sent * sum(kept) OVER whole - kept * sum(sent) OVER whole) AS here,
        abs(sum(sent) OVER so_far * sum(kept) OVER whole - sum(kept) OVER so_far * sum(sent) OVER whole) AS up_to_here
    FROM sides
    WINDOW whole AS (PARTITION BY delivery_id, measure),
        so_far AS (PARTITION BY delivery_id, measure ORDER BY minutes)
),
gaps AS (
    SELECT delivery_id, measure, coalesce(sum(sent), 0)::BIGINT AS record_count,
        coalesce(sum(kept), 0)::BIGINT AS baseline_count,
        if(measure = 'attendance_type_code', sum(here) // 2, max(up_to_here)) AS gap,
        coalesce(sum(sent) FILTER (kept = 0), 0)::BIGINT AS unseen_count
    FROM valid_deliveries JOIN measures ON true LEFT JOIN compared USING (delivery_id, measure)
    GROUP BY delivery_id, measure
)
SELECT delivery_id, measure, record_count, baseline_count,
    gap / nullif(record_count * baseline_count, 0) AS distance, unseen_count,
    record_count >= 100 AND gap * 10 > record_count * baseline_count AS drifted
FROM gaps
