SELECT zone_id, zone_name FROM zone_rows
