WITH offsets AS (
    SELECT DISTINCT topic, "partition", "offset" FROM web_messages
), marked AS (
    SELECT o.*, EXISTS (
        SELECT 1 FROM ingest_commits c
        WHERE c.topic = o.topic AND c."partition" = o."partition"
          AND c.start_offset <= o."offset" AND o."offset" < c.end_offset) AS done
    FROM offsets o
), starts AS (
    SELECT topic, "partition",
           coalesce(min("offset") FILTER (WHERE NOT done), max("offset") + 1) AS starting_offset
    FROM marked GROUP BY ALL
)
SELECT topic, "partition", starting_offset,
       count(*) FILTER (WHERE "offset" < starting_offset) AS n_skipped,
       count(*) FILTER (WHERE "offset" >= starting_offset AND done) AS n_reread,
       count(*) FILTER (WHERE NOT done) AS n_new
FROM marked JOIN starts USING (topic, "partition")
GROUP BY ALL
