-- uses: decoded_messages
-- Distinct messages whose value cannot be decoded, with the reason and byte length.
SELECT topic, "partition", "offset", outcome AS reason, CAST(octet_length(value) AS INTEGER) AS value_length
FROM decoded_messages WHERE NOT valid
