-- uses: constant_website_rows, least_squares
-- Weights when website time is constant: 0 for it, least squares without it for the rest.
, names AS (
  SELECT coalesce(list('address=' || address ORDER BY idx) FILTER (WHERE idx < (SELECT k FROM n_cats)), [])
         || ['avg_session_length', 'time_on_app', 'time_on_website', 'length_of_membership',
             'intercept'] AS feature
  FROM cats), weights AS (
  SELECT w[1:k - 1] || [w[k], w[k + 1], 0.0, w[k + 2], w[k + 3]] AS weight FROM solution, n_cats)
SELECT unnest(feature) AS feature, unnest(weight) AS weight FROM names, weights
