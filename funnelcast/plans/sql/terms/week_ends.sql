-- The midnights that began today and the same day of last week.
SELECT as_of FROM generate_series(TIMESTAMP '2026-11-09', TIMESTAMP '2026-11-16', INTERVAL 7 DAY) days(as_of)
