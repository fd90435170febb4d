WITH RECURSIVE claims AS MATERIALIZED (
    SELECT DISTINCT mmsi,
           claim: unnest(['hull ' || nullif(imo, 'IMO0000000'), 'sign ' || call_sign])
    FROM clean_positions
), linked AS MATERIALIZED (
    SELECT DISTINCT one.mmsi, other.mmsi AS partner FROM claims one JOIN claims other USING (claim)
), reached (mmsi, member) AS (
    SELECT mmsi, mmsi FROM claims
    UNION
    SELECT reached.mmsi, partner FROM reached JOIN linked ON linked.mmsi = member
)
SELECT mmsi, group_id: min(member), group_size: count(*) FROM reached GROUP BY mmsi
