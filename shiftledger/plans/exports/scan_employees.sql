SELECT employee_id, family_name, given_name, is_valid FROM employees
