-- Each sender's latest archived message, labelled with spend from the sender's newest training
-- record that has one, split by the seeded hash of the email.
, latest AS (
  SELECT * FROM decoded_messages WHERE valid
  QUALIFY row_number() OVER (PARTITION BY email ORDER BY "timestamp" DESC, "offset" DESC,
                             "partition" DESC, topic DESC) = 1
), spend AS (
  SELECT email, yearly_amount_spent FROM activity_records
  WHERE email IS NOT NULL AND yearly_amount_spent IS NOT NULL AND NOT isnan(yearly_amount_spent)
  QUALIFY row_number() OVER (PARTITION BY email ORDER BY record_id DESC) = 1
), usable AS (
  SELECT l.email, l.address, s.yearly_amount_spent AS label,
         [l.avg_session_length, l.time_on_app, l.time_on_website,
          CAST(l.length_of_membership AS DOUBLE)] AS nums,
         CASE WHEN substr(md5('42:' || l.email), 1, 8) < 'cccccccd' THEN 'train' ELSE 'test' END AS part
  FROM latest l JOIN spend s ON l.email = s.email
  WHERE NOT isnan(l.avg_session_length) AND NOT isnan(l.time_on_app)
    AND NOT isnan(l.time_on_website)
)
