SELECT record_id, venue_tag, venue FROM records
