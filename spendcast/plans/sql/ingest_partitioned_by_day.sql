-- uses: decoded_messages
-- The archive with each message's timestamp and its UTC date.
SELECT topic, "partition", "offset", "timestamp", CAST(timezone('UTC', "timestamp") AS DATE) AS event_date,
       email, address, avg_session_length, time_on_app, time_on_website, length_of_membership
FROM decoded_messages WHERE valid
