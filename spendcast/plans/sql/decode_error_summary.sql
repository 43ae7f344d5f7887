-- uses: decoded_messages
-- Distinct messages per topic and decoding outcome.
SELECT topic, outcome, COUNT(*) AS n_messages FROM decoded_messages GROUP BY topic, outcome
