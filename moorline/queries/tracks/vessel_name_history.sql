WITH reported AS (
    UNPIVOT (SELECT mmsi, observed_at, vessel_name, imo, call_sign FROM clean_positions)
    ON vessel_name, imo, call_sign INTO NAME attribute VALUE attribute_value
), changes AS (
    SELECT *, place: row_number() OVER history, total: count(*) OVER (PARTITION BY mmsi, attribute)
    FROM reported
    WINDOW history AS (PARTITION BY mmsi, attribute ORDER BY observed_at)
    QUALIFY attribute_value IS DISTINCT FROM lag(attribute_value) OVER history
)
SELECT mmsi, attribute,
       version: row_number() OVER versions,
       attribute_value,
       valid_from: observed_at,
       valid_to: lead(observed_at) OVER versions,
       ping_count: coalesce(lead(place) OVER versions, total + 1) - place
FROM changes
WINDOW versions AS (PARTITION BY mmsi, attribute ORDER BY observed_at)
