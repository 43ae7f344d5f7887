-- uses: decoded_messages
-- Model 1004 minus model 1002 on archived messages both can score, per country.
, a AS (SELECT * FROM saved_models WHERE model_id = 1002),
  b AS (SELECT * FROM saved_models WHERE model_id = 1004),
  pairs AS (
    SELECT x.address, (b.intercept
         + CASE WHEN list_position(b.category_labels, x.address) < len(b.category_labels)
                THEN b.weights[list_position(b.category_labels, x.address)] ELSE 0.0 END
         + b.weights[len(b.category_labels) - 1 + list_position(b.numeric_cols, 'avg_session_length')] * x.avg_session_length
         + b.weights[len(b.category_labels) - 1 + list_position(b.numeric_cols, 'time_on_app')] * x.time_on_app
         + b.weights[len(b.category_labels) - 1 + list_position(b.numeric_cols, 'time_on_website')] * x.time_on_website
         + b.weights[len(b.category_labels) - 1 + list_position(b.numeric_cols, 'length_of_membership')] * CAST(x.length_of_membership AS DOUBLE)) - (a.intercept
         + CASE WHEN list_position(a.category_labels, x.address) < len(a.category_labels)
                THEN a.weights[list_position(a.category_labels, x.address)] ELSE 0.0 END
         + a.weights[len(a.category_labels) - 1 + list_position(a.numeric_cols, 'avg_session_length')] * x.avg_session_length
         + a.weights[len(a.category_labels) - 1 + list_position(a.numeric_cols, 'time_on_app')] * x.time_on_app
         + a.weights[len(a.category_labels) - 1 + list_position(a.numeric_cols, 'time_on_website')] * x.time_on_website
         + a.weights[len(a.category_labels) - 1 + list_position(a.numeric_cols, 'length_of_membership')] * CAST(x.length_of_membership AS DOUBLE)) AS diff
    FROM decoded_messages x, a, b
    WHERE x.valid AND list_contains(a.category_labels, x.address) AND NOT isnan(x.avg_session_length) AND NOT isnan(x.time_on_app) AND NOT isnan(x.time_on_website) AND list_contains(b.category_labels, x.address) AND NOT isnan(x.avg_session_length) AND NOT isnan(x.time_on_app) AND NOT isnan(x.time_on_website))
SELECT address, COUNT(*) AS n_scored, avg(diff) AS mean_diff, max(abs(diff)) AS max_abs_diff
FROM pairs GROUP BY address
