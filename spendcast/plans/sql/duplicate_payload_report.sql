-- Replayed envelope rows and distinct payloads per topic partition.
WITH per_offset AS (
  SELECT topic, "partition", "offset", COUNT(*) AS n_rows, any_value(value) AS value
  FROM web_messages GROUP BY topic, "partition", "offset"
)
SELECT topic, "partition", SUM(n_rows) AS n_rows, COUNT(*) AS n_messages,
       COUNT(*) FILTER (WHERE value IS NULL) AS n_null_values,
       COUNT(DISTINCT value) AS n_distinct_values
FROM per_offset
GROUP BY topic, "partition"
