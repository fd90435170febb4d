-- Pairs of one vessel's visits in which neither is over when the other begins.
SELECT one.mmsi, one, other
FROM port_visits one
JOIN port_visits other ON one.mmsi = other.mmsi
WHERE other.visit_id > one.visit_id
  AND NOT (one.exited_at <= other.entered_at OR other.exited_at <= one.entered_at)
