SELECT zone_id, zone_name, zone_kind, port_code
FROM geofences
WHERE port_code NOTNULL AND port_code NOT IN (SELECT port_code FROM ports)
