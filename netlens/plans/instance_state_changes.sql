-- Each VM's state changes between consecutive listings, appearance and disappearance included.
WITH polls AS (SELECT poll_ts, row_number() OVER (ORDER BY poll_ts) AS listing FROM (SELECT DISTINCT poll_ts FROM instances)),
s AS (
    SELECT i.uuid, i.poll_ts, p.listing, min(i.state) AS state
    FROM instances i JOIN polls p ON i.poll_ts = p.poll_ts GROUP BY i.uuid, i.poll_ts, p.listing
),
w AS (
    SELECT *, lag(listing) OVER (PARTITION BY uuid ORDER BY listing) AS prev_listing,
        lag(state) OVER (PARTITION BY uuid ORDER BY listing) AS prev_state,
        lead(listing) OVER (PARTITION BY uuid ORDER BY listing) AS next_listing
    FROM s
)
SELECT uuid, poll_ts, CASE WHEN prev_listing = listing - 1 THEN prev_state END AS from_state, state AS to_state
FROM w WHERE NOT (coalesce(prev_listing = listing - 1, false) AND prev_state IS NOT DISTINCT FROM state)
UNION ALL
SELECT w.uuid, p.poll_ts, w.state, NULL
FROM w JOIN polls p ON p.listing = w.listing + 1
WHERE w.next_listing IS NULL OR w.next_listing > w.listing + 1
