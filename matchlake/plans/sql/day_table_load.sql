SELECT * FROM day_table
