-- uses: spend_rows, least_squares
-- Fitted weight of every model term: category slots, the four numbers, the intercept.
, names AS (
  SELECT coalesce(list('address=' || address ORDER BY idx) FILTER (WHERE idx < (SELECT k FROM n_cats)), [])
         || ['avg_session_length', 'time_on_app', 'time_on_website', 'length_of_membership',
             'intercept'] AS feature
  FROM cats)
SELECT unnest(feature) AS feature, unnest(w) AS weight FROM names, solution
