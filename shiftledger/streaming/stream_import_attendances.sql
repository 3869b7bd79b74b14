SELECT * EXCLUDE (merge_result) FROM imported_attendances
