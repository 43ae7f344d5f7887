-- uses: decoded_messages
-- The archive: one row per distinct message with a valid value.
SELECT topic, "partition", "offset", email, address, avg_session_length, time_on_app,
       time_on_website, length_of_membership
FROM decoded_messages WHERE valid
