-- Predictions of registry model 1002 for every record it can score.
WITH m AS (SELECT * FROM saved_models WHERE model_id = 1002),
scored AS (
  SELECT r.record_id,
         m.intercept
         + CASE WHEN list_position(m.category_labels, r.address) < len(m.category_labels)
                THEN m.weights[list_position(m.category_labels, r.address)] ELSE 0.0 END
         + m.weights[len(m.category_labels) - 1 + list_position(m.numeric_cols, 'avg_session_length')] * r.avg_session_length
         + m.weights[len(m.category_labels) - 1 + list_position(m.numeric_cols, 'time_on_app')] * r.time_on_app
         + m.weights[len(m.category_labels) - 1 + list_position(m.numeric_cols, 'time_on_website')] * r.time_on_website
         + m.weights[len(m.category_labels) - 1 + list_position(m.numeric_cols, 'length_of_membership')] * CAST(r.length_of_membership AS DOUBLE)
           AS prediction
  FROM activity_records r, m
  WHERE list_contains(m.category_labels, r.address)
    AND r.avg_session_length IS NOT NULL AND NOT isnan(r.avg_session_length)
    AND r.time_on_app IS NOT NULL AND NOT isnan(r.time_on_app)
    AND r.time_on_website IS NOT NULL AND NOT isnan(r.time_on_website)
    AND r.length_of_membership IS NOT NULL
)
SELECT record_id, prediction FROM scored
