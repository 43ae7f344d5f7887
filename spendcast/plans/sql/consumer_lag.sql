-- How far the committed offsets of each topic partition lag behind its log.
WITH log AS (
  SELECT topic, "partition", min("offset") AS log_start_offset, max("offset") + 1 AS log_end_offset
  FROM web_messages GROUP BY topic, "partition"
), entries AS (
  SELECT DISTINCT * FROM ingest_commits
), done AS (
  SELECT topic, "partition", max(end_offset) AS committed_offset, COUNT(DISTINCT batch_id) AS n_batches,
         max(committed_at) AS last_commit_at
  FROM entries GROUP BY topic, "partition"
)
SELECT l.topic, l."partition", l.log_start_offset, l.log_end_offset, d.committed_offset,
       coalesce(d.n_batches, 0) AS n_batches,
       l.log_end_offset - coalesce(d.committed_offset, l.log_start_offset) AS lag,
       d.last_commit_at
FROM log l LEFT JOIN done d ON l.topic = d.topic AND l."partition" = d."partition"
