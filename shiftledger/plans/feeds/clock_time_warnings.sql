SELECT delivery_id, line_no, field_name, employee_id, attendance_date, raw_value, converted,
    CASE WHEN m IS NULL THEN 'not_a_number' WHEN m < 0 THEN 'negative' WHEN m >= 6000 THEN 'too_large' END AS problem
FROM (
    SELECT *, unnest(['scheduled_start_time', 'scheduled_end_time', 'start_time', 'end_time']) AS field_name,
        unnest(f[5:8]) AS raw_value, unnest(n[5:8]) AS m, unnest(clock) AS converted
    FROM attendance_lines
)
WHERE raw_value <> '' AND problem IS NOT NULL
