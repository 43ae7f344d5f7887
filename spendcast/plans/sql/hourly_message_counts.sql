-- uses: decoded_messages
-- Distinct messages per topic and event-time hour, with valid ones and distinct senders.
SELECT topic, to_timestamp(floor(epoch("timestamp") / 3600) * 3600) AS window_start, COUNT(*) AS n_messages,
       COUNT(*) FILTER (WHERE valid) AS n_valid,
       COUNT(DISTINCT email) FILTER (WHERE valid) AS n_emails
FROM decoded_messages
GROUP BY topic, to_timestamp(floor(epoch("timestamp") / 3600) * 3600)
