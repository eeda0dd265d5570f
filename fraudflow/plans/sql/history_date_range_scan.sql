-- Archived rows of the first half of February 2026, every column unchanged.
SELECT *
FROM payment_archive
WHERE event_time >= TIMESTAMPTZ '2026-02-01 00:00:00+00' AND event_time < TIMESTAMPTZ '2026-02-15 00:00:00+00'
