SELECT *, date_diff('us', silent_from, coalesce(silent_to, latest)) / 3600e6 AS silent_hours
FROM port_pauses, (SELECT max(observed_at) AS latest FROM clean_positions)
WHERE silent_hours > 3
