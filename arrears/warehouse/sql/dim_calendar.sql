SELECT * FROM calendar_dimension
