-- uses: decoded_messages
-- The six fields of every envelope row with a valid value, repeats kept.
SELECT email, address, avg_session_length, time_on_app, time_on_website, length_of_membership
FROM decoded_rows WHERE valid
