SELECT * FROM imported_employees
