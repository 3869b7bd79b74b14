SELECT employee_id,
    replace(family_name, ',', chr(9)) AS sent_family_name,
    replace(given_name, ',', chr(9)) AS sent_given_name,
    nullif(replace(family_name, chr(9), ','), '') AS loaded_family_name,
    nullif(replace(given_name, chr(9), ','), '') AS loaded_given_name
FROM employees
