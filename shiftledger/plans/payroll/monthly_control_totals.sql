WITH entries AS (
    SELECT 'opening' AS kind, attendance_date, unnest(v) FROM stored_attendances
    UNION ALL BY NAME
    SELECT 'received' AS kind, attendance_date, unnest(v) FROM attendance_lines
    UNION ALL BY NAME
    SELECT 'superseded' AS kind, attendance_date, unnest(v)
    FROM attendance_lines ANTI JOIN last_attendance_lines USING (load_no)
    UNION ALL BY NAME
    SELECT 'overwritten' AS kind, attendance_date, unnest(v)
    FROM stored_attendances SEMI JOIN attendance_lines USING (employee_id, attendance_date)
    UNION ALL BY NAME
    SELECT 'closing' AS kind, * FROM imported_attendances
)
SELECT date_trunc('month', attendance_date)::DATE AS month_start, measure,
    coalesce(sum(amount) FILTER (kind = 'opening'), 0)::BIGINT AS opening,
    coalesce(sum(amount) FILTER (kind = 'received'), 0)::BIGINT AS received,
    coalesce(sum(amount) FILTER (kind = 'superseded'), 0)::BIGINT AS superseded,
    coalesce(sum(amount) FILTER (kind = 'overwritten'), 0)::BIGINT AS overwritten,
    coalesce(sum(amount) FILTER (kind = 'closing'), 0)::BIGINT AS closing
FROM entries UNPIVOT INCLUDE NULLS (amount FOR measure IN (
    working_minutes, absence_minutes, over_time_minutes, midnight_working_minutes, over_60_over_time_minutes))
GROUP BY ALL
