-- Categories of the usable training rows, ranked by count then text.
WITH usable AS (
  SELECT address FROM activity_records
  WHERE yearly_amount_spent IS NOT NULL AND NOT isnan(yearly_amount_spent)
    AND address IS NOT NULL
    AND avg_session_length IS NOT NULL AND NOT isnan(avg_session_length)
    AND time_on_app IS NOT NULL AND NOT isnan(time_on_app)
    AND time_on_website IS NOT NULL AND NOT isnan(time_on_website)
    AND length_of_membership IS NOT NULL
    AND substr(md5('42:' || CAST(record_id AS VARCHAR)), 1, 8) < 'cccccccd'
), counted AS (
  SELECT address, COUNT(*) AS n_rows FROM usable GROUP BY address
), ranked AS (
  SELECT address, n_rows,
         CAST(row_number() OVER (ORDER BY n_rows DESC, address) - 1 AS INTEGER) AS category_index
  FROM counted
)
SELECT address, n_rows, category_index,
       category_index < (SELECT max(category_index) FROM ranked) AS has_slot
FROM ranked
