-- Usable training-table rows for the spend model, split by the seeded record_id hash:
-- the category, the numeric features as a list, and the label.
WITH RECURSIVE usable AS (
  SELECT record_id, address, avg_session_length, time_on_app, time_on_website,
         length_of_membership, yearly_amount_spent AS label,
         [avg_session_length, time_on_app, time_on_website, CAST(length_of_membership AS DOUBLE)] AS nums,
         CASE WHEN substr(md5('42:' || CAST(record_id AS VARCHAR)), 1, 8) < 'cccccccd'
              THEN 'train' ELSE 'test' END AS part
  FROM activity_records
  WHERE yearly_amount_spent IS NOT NULL AND NOT isnan(yearly_amount_spent)
    AND address IS NOT NULL
    AND avg_session_length IS NOT NULL AND NOT isnan(avg_session_length)
    AND time_on_app IS NOT NULL AND NOT isnan(time_on_app)
    AND time_on_website IS NOT NULL AND NOT isnan(time_on_website)
    AND length_of_membership IS NOT NULL
)
