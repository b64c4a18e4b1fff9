SELECT * FROM origin_variables
