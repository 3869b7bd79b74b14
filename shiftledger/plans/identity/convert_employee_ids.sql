SELECT id_a AS employee_id_a,
    CASE WHEN converted_key IS NULL THEN 'invalid' WHEN trim(id_a, ' ') = '' THEN 'blank'
         WHEN trim(id_a, ' ') LIKE 'H%' THEN 'passed' WHEN strlen(trim(id_a, ' ')) <= 6 THEN 'padded'
         ELSE 'cut' END AS id_form,
    converted_key AS employee_id, nullif(regexp_replace(converted_key, '^H?0*', ''), '') AS exported_id,
    count(*) AS line_count
FROM split_lines JOIN id_keys ON id_a = f[1]
GROUP BY ALL
