SELECT visit_id: one.visit_id, overlapping_visit_id: other.visit_id, mmsi
FROM visit_overlaps
WHERE NOT (one.has_identity_conflict OR other.has_identity_conflict)
