-- Host samples of the run that sees the newest sample: [newest + 1 min - 6 min, newest].
SELECT * FROM host_samples
WHERE ts BETWEEN (SELECT max(ts) FROM host_samples) + INTERVAL 1 MINUTE - INTERVAL 6 MINUTE
             AND (SELECT max(ts) FROM host_samples)
