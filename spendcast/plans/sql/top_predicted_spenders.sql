-- uses: decoded_messages
-- The hundred senders whose latest activity model 1002 predicts to spend the most.
, m AS (SELECT * FROM saved_models WHERE model_id = 1002),
  x AS (
    SELECT * FROM decoded_messages WHERE valid
    QUALIFY row_number() OVER (PARTITION BY email ORDER BY "timestamp" DESC, "offset" DESC,
                               "partition" DESC, topic DESC) = 1),
  scored AS (
    SELECT x.email, m.intercept
         + CASE WHEN list_position(m.category_labels, x.address) < len(m.category_labels)
                THEN m.weights[list_position(m.category_labels, x.address)] ELSE 0.0 END
         + m.weights[len(m.category_labels) - 1 + list_position(m.numeric_cols, 'avg_session_length')] * x.avg_session_length
         + m.weights[len(m.category_labels) - 1 + list_position(m.numeric_cols, 'time_on_app')] * x.time_on_app
         + m.weights[len(m.category_labels) - 1 + list_position(m.numeric_cols, 'time_on_website')] * x.time_on_website
         + m.weights[len(m.category_labels) - 1 + list_position(m.numeric_cols, 'length_of_membership')] * CAST(x.length_of_membership AS DOUBLE) AS prediction FROM x, m WHERE list_contains(m.category_labels, x.address) AND NOT isnan(x.avg_session_length) AND NOT isnan(x.time_on_app) AND NOT isnan(x.time_on_website))
SELECT CAST(row_number() OVER (ORDER BY prediction DESC, email) AS INTEGER) AS rank, email, prediction
FROM scored ORDER BY prediction DESC, email LIMIT 100
