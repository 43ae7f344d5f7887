-- Usable spend rows once website time is set to 38.0 in every row (so its original value plays
-- no part): a constant column, which cannot be told from the intercept and is left out of the fit.
WITH RECURSIVE usable AS (
  SELECT record_id, address, yearly_amount_spent AS label,
         [avg_session_length, time_on_app, CAST(length_of_membership AS DOUBLE)] AS nums,
         CASE WHEN substr(md5('42:' || CAST(record_id AS VARCHAR)), 1, 8) < 'cccccccd'
              THEN 'train' ELSE 'test' END AS part
  FROM activity_records
  WHERE yearly_amount_spent IS NOT NULL AND NOT isnan(yearly_amount_spent)
    AND address IS NOT NULL AND avg_session_length IS NOT NULL AND NOT isnan(avg_session_length)
    AND time_on_app IS NOT NULL AND NOT isnan(time_on_app)
    AND length_of_membership IS NOT NULL
)
