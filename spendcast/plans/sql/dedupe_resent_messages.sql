-- uses: decoded_messages
-- Groups of re-sent messages: equal topic, partition, key and value.
SELECT topic, "partition", min("offset") AS "offset", arg_min(email, "offset") AS email,
       COUNT(*) AS n_copies
FROM decoded_messages WHERE valid
GROUP BY topic, "partition", key, value
