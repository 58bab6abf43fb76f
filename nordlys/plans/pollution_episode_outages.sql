WITH {{outages}}, {{stations}}, {{air}},
over_limit AS (
    SELECT id, day, day - CAST(row_number() OVER (PARTITION BY id ORDER BY day) AS INTEGER) AS run
    FROM daily WHERE component = 'PM10' AND mean_value > 50
),
episodes AS (
    SELECT o.id, s.municipality, min(day) AS episode_start, max(day) AS episode_end,
           timezone('UTC', CAST(min(day) AS TIMESTAMP)) - INTERVAL 1 HOUR AS starts,
           timezone('UTC', CAST(max(day) AS TIMESTAMP)) + INTERVAL 23 HOUR AS ends
    FROM over_limit o JOIN aq_stations s ON s.id = o.id
    GROUP BY o.id, s.municipality, o.run
)
SELECT e.id, e.episode_start, e.episode_end, o.npra_id, o.outage_start, o.outage_end,
       date_diff('hour', greatest(e.starts, o.outage_start), least(e.ends, o.outage_end)) AS overlap_hours
FROM episodes e
JOIN stations p ON lpad(CAST(p.municipality AS VARCHAR), 4, '0') = e.municipality
JOIN outages o ON o.npra_id = p.npra_id
WHERE o.outage_start < e.ends AND e.starts < o.outage_end
