-- Empty, overlapping and missing offset ranges in the commit log.
WITH entries AS (SELECT DISTINCT * FROM ingest_commits),
ordered AS (
  SELECT *, lag(end_offset) OVER (PARTITION BY topic, "partition"
                                  ORDER BY start_offset, end_offset, batch_id) AS prev_end
  FROM entries
)
SELECT topic, "partition", batch_id, 'empty_range' AS kind, start_offset AS expected_offset,
       end_offset AS found_offset FROM ordered WHERE end_offset <= start_offset
UNION ALL
SELECT topic, "partition", batch_id, 'overlap', prev_end, start_offset FROM ordered
WHERE start_offset < prev_end
UNION ALL
SELECT topic, "partition", batch_id, 'gap', prev_end, start_offset FROM ordered
WHERE start_offset > prev_end
