-- uses: decoded_messages, spend_rows_after, least_squares
-- Archived messages scored with the spend model fitted on the training part.
, msgs AS (
  SELECT x.*, c.idx FROM decoded_messages x JOIN cats c ON x.address = c.address
  WHERE x.valid AND NOT isnan(x.avg_session_length) AND NOT isnan(x.time_on_app)
    AND NOT isnan(x.time_on_website))
SELECT m.topic, m."partition", m."offset", m.email, m.address,
       list_dot_product([CASE WHEN m.idx = s THEN 1.0 ELSE 0.0 END FOR s IN range(1, n_cats.k)]
                        || [m.avg_session_length, m.time_on_app, m.time_on_website,
                            CAST(m.length_of_membership AS DOUBLE), 1.0], solution.w) AS prediction
FROM msgs m, n_cats, solution
