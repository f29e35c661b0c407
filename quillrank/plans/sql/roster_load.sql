SELECT alias, member AS primary_name, department, line_id FROM roster
