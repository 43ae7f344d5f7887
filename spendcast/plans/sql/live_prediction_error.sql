-- uses: decoded_messages
-- Daily error of model 1002 on the stream, against each sender's newest known spend.
, m AS (SELECT * FROM saved_models WHERE model_id = 1002)
, predictions AS (
  SELECT CAST(x.timestamp AT TIME ZONE 'UTC' AS DATE) AS day, x.email,
         m.intercept
         + CASE WHEN list_position(m.category_labels, x.address) < len(m.category_labels)
                THEN m.weights[list_position(m.category_labels, x.address)] ELSE 0.0 END
         + list_dot_product(m.weights[len(m.category_labels):],
             [x.avg_session_length, x.time_on_app, x.time_on_website,
              CAST(x.length_of_membership AS DOUBLE)]) AS prediction
  FROM decoded_messages x, m
  WHERE x.valid AND list_contains(m.category_labels, x.address) AND NOT isnan(x.avg_session_length)
    AND NOT isnan(x.time_on_app) AND NOT isnan(x.time_on_website))
, actual AS (
  SELECT email, max_by(yearly_amount_spent, record_id) AS spend FROM activity_records
  WHERE email IS NOT NULL AND yearly_amount_spent IS NOT NULL AND NOT isnan(yearly_amount_spent)
  GROUP BY email)
SELECT day, COUNT(*) AS n_scored, COUNT(spend) AS n_matched,
       sqrt(avg((spend - prediction) * (spend - prediction))) AS rmse,
       avg(spend - prediction) AS mean_error
FROM predictions LEFT JOIN actual USING (email) GROUP BY day
