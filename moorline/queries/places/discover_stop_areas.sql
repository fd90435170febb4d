WITH RECURSIVE dense AS MATERIALIZED (
    SELECT cell: [floor(lat * 256)::INT, floor(IF(lon = 180, -180, lon) * 256)::INT],
           ping_count: count(*),
           vessel_count: count(DISTINCT mmsi),
           outside_pings: count(*) - count(listed)
    FROM trusted_pings
    LEFT JOIN (SELECT DISTINCT mmsi, observed_at, true AS listed FROM port_positions)
        USING (mmsi, observed_at)
    WHERE sog_knots < 0.5
    GROUP BY ALL
    HAVING count(*) >= 5
), touching AS MATERIALIZED (
    SELECT one.cell, other.cell AS neighbour
    FROM dense one, dense other
    WHERE abs(one.cell[1] - other.cell[1]) <= 1
      AND abs(one.cell[2] - other.cell[2]) IN (0, 1, 360 * 256 - 1)
), reached (cell, member) AS (
    SELECT cell, cell FROM dense
    UNION
    SELECT reached.cell, neighbour FROM reached JOIN touching ON touching.cell = member
)
SELECT cell_y: cell[1], cell_x: cell[2], area_y: min(member)[1], area_x: min(member)[2],
       area_cells: count(*), ping_count, vessel_count, outside_pings
FROM dense
JOIN reached USING (cell)
GROUP BY cell, ping_count, vessel_count, outside_pings
