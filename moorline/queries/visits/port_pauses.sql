-- Each distinct time at which a port was heard, and the next such time.
SELECT port_code,
       silent_from: observed_at,
       silent_to: lead(observed_at) OVER (PARTITION BY port_code ORDER BY observed_at)
FROM (SELECT DISTINCT port_code, observed_at FROM port_pings)
