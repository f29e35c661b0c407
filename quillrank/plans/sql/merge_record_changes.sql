SELECT record_key, record_id, change_id, record_xml FROM current_versions
