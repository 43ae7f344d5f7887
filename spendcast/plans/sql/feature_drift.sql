-- uses: decoded_messages
-- Mean of every model feature in training and in the stream.
, sides AS (
  SELECT 'train' AS side, address, avg_session_length, time_on_app, time_on_website,
         CAST(length_of_membership AS DOUBLE) AS length_of_membership
  FROM activity_records
  WHERE yearly_amount_spent IS NOT NULL AND NOT isnan(yearly_amount_spent) AND address IS NOT NULL
    AND length_of_membership IS NOT NULL AND avg_session_length IS NOT NULL
    AND time_on_app IS NOT NULL AND time_on_website IS NOT NULL
  UNION ALL
  SELECT 'stream', address, avg_session_length, time_on_app, time_on_website, length_of_membership
  FROM decoded_messages WHERE valid)
, clean AS (
  SELECT * FROM sides
  WHERE NOT isnan(avg_session_length) AND NOT isnan(time_on_app) AND NOT isnan(time_on_website))
, long_form AS (
  UNPIVOT clean ON avg_session_length, time_on_app, time_on_website, length_of_membership
  INTO NAME feature VALUE x)
, addresses AS (SELECT DISTINCT address AS name FROM clean)
, features AS (
  SELECT side, feature, x FROM long_form
  UNION ALL
  SELECT side, 'address=' || name, CASE WHEN address = name THEN 1.0 ELSE 0.0 END
  FROM clean, addresses)
, moments AS (
  SELECT feature, avg(x) FILTER (WHERE side = 'train') AS train_mean,
         stddev_pop(x) FILTER (WHERE side = 'train') AS train_stddev,
         avg(x) FILTER (WHERE side = 'stream') AS stream_mean
  FROM features GROUP BY feature)
SELECT *, CASE WHEN train_stddev > 0 THEN (stream_mean - train_mean) / train_stddev END AS shift
FROM moments
