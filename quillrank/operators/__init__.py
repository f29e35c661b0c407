"""DataFrame transformations for records, rosters, members and venues."""
