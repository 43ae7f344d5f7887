-- uses: decoded_messages
-- Each sender's activity over all archived messages.
SELECT email, COUNT(*) AS n_messages, min("timestamp") AS first_seen, max("timestamp") AS last_seen,
       COUNT(DISTINCT address) AS n_addresses,
       avg(avg_session_length) FILTER (WHERE NOT isnan(avg_session_length)) AS mean_session_length,
       max(length_of_membership) AS max_membership
FROM decoded_messages WHERE valid
GROUP BY email
