WITH RECURSIVE journeys (origin_port, reached_port, arrival, legs) AS (
    SELECT from_port, to_port, min(arrived_at), 1 FROM voyage_legs GROUP BY ALL
    UNION ALL
    SELECT origin_port, to_port, min(arrived_at), legs + 1
    FROM journeys
    JOIN voyage_legs ON from_port = reached_port AND departed_at >= arrival
    GROUP BY ALL
)
SELECT origin_port, reached_port, earliest_arrival_at: min(arrival), fewest_legs: min(legs)
FROM journeys
WHERE origin_port != reached_port
GROUP BY ALL
