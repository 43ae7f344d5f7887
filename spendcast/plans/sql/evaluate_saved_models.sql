-- Error of every registry model on the records, against its own label column.
WITH pairs AS (
  SELECT m.model_id,
         CASE m.label_col WHEN 'yearly_amount_spent' THEN r.yearly_amount_spent
                          WHEN 'length_of_membership' THEN CAST(r.length_of_membership AS DOUBLE)
                          WHEN 'avg_session_length' THEN r.avg_session_length
                          WHEN 'time_on_app' THEN r.time_on_app
                          WHEN 'time_on_website' THEN r.time_on_website END AS label,
         list_contains(m.category_labels, r.address)
           AND r.avg_session_length IS NOT NULL AND NOT isnan(r.avg_session_length)
           AND r.time_on_app IS NOT NULL AND NOT isnan(r.time_on_app)
           AND r.time_on_website IS NOT NULL AND NOT isnan(r.time_on_website)
           AND r.length_of_membership IS NOT NULL AS ok,
         m.intercept
         + CASE WHEN list_position(m.category_labels, r.address) < len(m.category_labels)
                THEN m.weights[list_position(m.category_labels, r.address)] ELSE 0.0 END
         + m.weights[len(m.category_labels) - 1 + list_position(m.numeric_cols, 'avg_session_length')] * r.avg_session_length
         + m.weights[len(m.category_labels) - 1 + list_position(m.numeric_cols, 'time_on_app')] * r.time_on_app
         + m.weights[len(m.category_labels) - 1 + list_position(m.numeric_cols, 'time_on_website')] * r.time_on_website
         + m.weights[len(m.category_labels) - 1 + list_position(m.numeric_cols, 'length_of_membership')] * CAST(r.length_of_membership AS DOUBLE)
           AS prediction
  FROM saved_models m, activity_records r
), candidates AS (
  SELECT * FROM pairs WHERE label IS NOT NULL AND NOT isnan(label)
)
SELECT model_id,
       COUNT(*) FILTER (WHERE coalesce(ok, false)) AS n_scored,
       COUNT(*) FILTER (WHERE NOT coalesce(ok, false)) AS n_rejected,
       avg(CASE WHEN coalesce(ok, false) THEN (label - prediction) * (label - prediction) END) AS mse,
       sqrt(avg(CASE WHEN coalesce(ok, false) THEN (label - prediction) * (label - prediction) END)) AS rmse
FROM candidates
GROUP BY model_id
