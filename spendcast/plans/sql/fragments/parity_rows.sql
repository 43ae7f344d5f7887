-- Usable training-table rows when membership length is both the label and a feature.
WITH RECURSIVE usable AS (
  SELECT record_id, address, CAST(length_of_membership AS DOUBLE) AS label,
         [avg_session_length, time_on_app, time_on_website, CAST(length_of_membership AS DOUBLE)] AS nums,
         CASE WHEN substr(md5('42:' || CAST(record_id AS VARCHAR)), 1, 8) < 'cccccccd'
              THEN 'train' ELSE 'test' END AS part
  FROM activity_records
  WHERE address IS NOT NULL AND avg_session_length IS NOT NULL AND NOT isnan(avg_session_length)
    AND time_on_app IS NOT NULL AND NOT isnan(time_on_app)
    AND time_on_website IS NOT NULL AND NOT isnan(time_on_website)
    AND length_of_membership IS NOT NULL
)
