WITH offsets AS (
    SELECT topic, "partition", "offset", count(*) AS n FROM web_messages GROUP BY ALL
), numbered AS (
    SELECT *, "offset" - row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS run
    FROM offsets
), ranges AS (
    SELECT topic, "partition", min("offset") AS first_offset, max("offset") + 1 AS end_offset,
           CAST(sum(n) - count(*) AS BIGINT) AS n_replayed
    FROM numbered GROUP BY topic, "partition", run
)
SELECT topic, "partition", first_offset, end_offset,
       first_offset - lag(end_offset) OVER (
           PARTITION BY topic, "partition" ORDER BY first_offset) AS n_missing_before,
       n_replayed
FROM ranges
