WITH netted AS (
    SELECT *, (SELECT coalesce(sum(date_diff('us', silent_from, silent_to)), 0)::BIGINT
               FROM feed_outages outage
               WHERE outage.port_code = ping.port_code AND silent_to <= observed_at
                 AND epoch_us(silent_from) >= epoch_us(observed_at) - since) AS lost,
           lag(sog_knots) OVER (PARTITION BY mmsi, port_code ORDER BY observed_at) AS speed_before
    FROM port_steps ping
), labelled AS (
    SELECT *, max(IF(since - lost <= 21600e6, NULL, observed_at))
                  OVER (PARTITION BY mmsi, port_code ORDER BY observed_at) AS entered_at
    FROM netted
), visits AS (
    SELECT mmsi, port_code, entered_at,
           exited_at: max(observed_at),
           position_count: count(*),
           at_rest_hours:
               sum(IF(observed_at > entered_at AND speed_before < 0.5, since - lost, 0)) / 3600e6,
           outage_hours: sum(IF(observed_at > entered_at, lost, 0)) / 3600e6
    FROM labelled
    GROUP BY ALL
), flagged AS (
    SELECT *, EXISTS (
        FROM feed_outages outage
        WHERE outage.port_code = visits.port_code
          AND (date_diff('us', silent_to, entered_at) BETWEEN 0 AND 21600e6
               OR date_diff('us', exited_at, silent_from) BETWEEN 0 AND 21600e6)) AS next_to_outage
    FROM visits
)
SELECT *, NOT next_to_outage
          AND entered_at - INTERVAL 6 HOURS > (SELECT min(observed_at) FROM clean_positions)
          AND exited_at + INTERVAL 6 HOURS < (SELECT max(observed_at) FROM clean_positions)
          AS is_complete
FROM flagged
