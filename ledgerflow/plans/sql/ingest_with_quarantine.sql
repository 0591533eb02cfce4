SELECT table_name, row_key, rule, column_name FROM quarantine
