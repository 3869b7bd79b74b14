SELECT * FROM imported_attendances
