SELECT employee_id, TRY_CAST(trim(f[1], ' ') AS HUGEINT)::VARCHAR AS source_number,
    count(*) FILTER (feed = 'employees') AS employee_lines, count(*) FILTER (feed = 'attendances') AS attendance_lines,
    count(*) OVER (PARTITION BY employee_id) AS number_count
FROM checked_lines WHERE reason IS NULL AND regexp_full_match(f[1], ' *[0-9]+ *')
GROUP BY employee_id, source_number
QUALIFY number_count > 1
