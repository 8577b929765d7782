SELECT seq,
       CASE WHEN ts > TIMESTAMP '2027-01-01 00:00:00' THEN TIMESTAMP '2026-12-31 23:00:00' ELSE ts END AS ts,
       coalesce(ts > TIMESTAMP '2027-01-01 00:00:00', false) AS clamped
FROM conformed
