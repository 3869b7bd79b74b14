SELECT employee_id AS employee_id_b, nullif(regexp_replace(employee_id, '^H?0*', ''), '') AS employee_id_a,
    if(regexp_full_match(employee_id, 'H[0-9]{7}') AND converted_key = employee_id,
       TRY_CAST(id_a AS INT)::VARCHAR, employee_id) AS reimportable_id_a
FROM employees JOIN id_keys ON id_a = employee_id[2:7]
