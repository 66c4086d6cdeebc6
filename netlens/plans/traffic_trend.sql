-- The 300 one-second ticks ending at the newest tick, zero-filled.
WITH t AS ({{traffic_totals}}),
ticks AS (
    SELECT unnest(generate_series((SELECT max(tick) FROM t) - INTERVAL 299 SECOND, (SELECT max(tick) FROM t),
                                  INTERVAL 1 SECOND)) AS tick
)
SELECT ticks.tick, coalesce(t.bps, 0.0) AS bps FROM ticks LEFT JOIN t ON ticks.tick = t.tick
