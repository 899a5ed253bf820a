SELECT * FROM master_table
