SELECT * FROM staged_locations
