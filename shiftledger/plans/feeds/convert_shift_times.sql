SELECT *, count(*) AS line_count
FROM (
    SELECT unnest(['scheduled_start_time', 'scheduled_end_time', 'start_time', 'end_time']) AS field_name,
        unnest(f[5:8]) AS raw_value, unnest(clock) AS converted
    FROM attendance_lines
)
WHERE raw_value <> ''
GROUP BY field_name, raw_value, converted
