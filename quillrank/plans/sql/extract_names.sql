SELECT record_id, name_no, name FROM mentions
