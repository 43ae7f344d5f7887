-- uses: decoded_messages
-- Scored rows handed to the row writer: model 1002 predictions for every archived message it can score.
, m AS (SELECT * FROM saved_models WHERE model_id = 1002)
SELECT x.topic, x."partition", x."offset", x.email, x.address,
       m.intercept
         + CASE WHEN list_position(m.category_labels, x.address) < len(m.category_labels)
                THEN m.weights[list_position(m.category_labels, x.address)] ELSE 0.0 END
         + m.weights[len(m.category_labels) - 1 + list_position(m.numeric_cols, 'avg_session_length')] * x.avg_session_length
         + m.weights[len(m.category_labels) - 1 + list_position(m.numeric_cols, 'time_on_app')] * x.time_on_app
         + m.weights[len(m.category_labels) - 1 + list_position(m.numeric_cols, 'time_on_website')] * x.time_on_website
         + m.weights[len(m.category_labels) - 1 + list_position(m.numeric_cols, 'length_of_membership')] * CAST(x.length_of_membership AS DOUBLE) AS prediction
FROM decoded_messages x, m
WHERE x.valid AND list_contains(m.category_labels, x.address) AND NOT isnan(x.avg_session_length) AND NOT isnan(x.time_on_app) AND NOT isnan(x.time_on_website)
