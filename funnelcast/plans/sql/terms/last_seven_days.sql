-- The midnights that began today and the six days before it.
SELECT as_of FROM generate_series(TIMESTAMP '2026-11-10', TIMESTAMP '2026-11-16', INTERVAL 1 DAY) days(as_of)
