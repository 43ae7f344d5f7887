-- Messages more than an hour behind the latest earlier message of their partition.
WITH msgs AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM web_messages),
scanned AS (
  SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_earlier
  FROM msgs
)
SELECT topic, "partition", "offset", "timestamp", max_earlier,
       CAST(epoch_us(max_earlier) - epoch_us("timestamp") AS DOUBLE) / 1e6 AS lateness_seconds
FROM scanned
WHERE epoch_us(max_earlier) - epoch_us("timestamp") > 3600000000
