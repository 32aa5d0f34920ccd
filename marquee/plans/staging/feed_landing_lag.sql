-- Per landed batch: fetch and landing time, delay, size, landings and lateness.
WITH p AS (
  SELECT batch_id, src_pos, min(fetched_at) AS f, min(landed_at) AS l, count(*) AS n
  FROM feed_records GROUP BY batch_id, src_pos
),
b AS (
  SELECT batch_id, min(f) AS fetched_at, min(l) AS landed_at, count(*) AS row_count, max(n) AS landings
  FROM p GROUP BY batch_id
)
SELECT b.batch_id, b.fetched_at, b.landed_at,
       (epoch_us(b.landed_at) - epoch_us(b.fetched_at)) / 1e6 AS lag_seconds,
       b.row_count, b.landings,
       EXISTS (SELECT 1 FROM b AS o WHERE o.fetched_at > b.fetched_at AND o.landed_at < b.landed_at) AS late
FROM b
