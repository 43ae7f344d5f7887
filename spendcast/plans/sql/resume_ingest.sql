-- uses: decoded_messages
-- Archived messages at offsets no commit-log entry covers.
SELECT x.topic, x."partition", x."offset", x.email, x.address, x.avg_session_length, x.time_on_app,
       x.time_on_website, x.length_of_membership
FROM decoded_messages x
WHERE x.valid AND NOT EXISTS (
  SELECT 1 FROM ingest_commits c
  WHERE c.topic = x.topic AND c."partition" = x."partition"
    AND c.start_offset <= x."offset" AND x."offset" < c.end_offset)
