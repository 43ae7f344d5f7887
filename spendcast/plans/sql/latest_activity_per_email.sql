-- uses: decoded_messages
-- Each sender's latest archived message (by timestamp, then offset, partition, topic).
SELECT email, address, avg_session_length, time_on_app, time_on_website, length_of_membership,
       "timestamp" AS last_seen, n_messages
FROM (
  SELECT *, COUNT(*) OVER (PARTITION BY email) AS n_messages,
         row_number() OVER (PARTITION BY email ORDER BY "timestamp" DESC, "offset" DESC,
                            "partition" DESC, topic DESC) AS rn
  FROM decoded_messages WHERE valid
) t WHERE rn = 1
