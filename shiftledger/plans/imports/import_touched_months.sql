SELECT date_trunc('month', attendance_date)::DATE AS month_start,
    count(*) FILTER (merge_result <> 'inserted') AS rows_before,
    count(*) FILTER (merge_result = 'inserted') AS inserted,
    count(*) FILTER (merge_result IN ('changed', 'unchanged')) AS updated,
    count(*) AS rows_after,
    coalesce(sum(working_minutes), 0)::BIGINT AS working_minutes_after,
    inserted + updated > 0 AS rewritten
FROM imported_attendances
GROUP BY month_start
