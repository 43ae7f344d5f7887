-- Accepted export rows usable for the spend model, split by the seeded hash of file and line.
, usable AS (
  SELECT file_name, line_no, address, yearly_amount_spent AS label,
         [avg_session_length, time_on_app, time_on_website, CAST(length_of_membership AS DOUBLE)] AS nums,
         CASE WHEN substr(md5('42:' || file_name || ':' || CAST(line_no AS VARCHAR)), 1, 8) < 'cccccccd'
              THEN 'train' ELSE 'test' END AS part
  FROM accepted_export_rows
  WHERE yearly_amount_spent IS NOT NULL AND NOT isnan(yearly_amount_spent)
    AND address IS NOT NULL
    AND avg_session_length IS NOT NULL AND NOT isnan(avg_session_length)
    AND time_on_app IS NOT NULL AND NOT isnan(time_on_app)
    AND time_on_website IS NOT NULL AND NOT isnan(time_on_website)
    AND length_of_membership IS NOT NULL
)
