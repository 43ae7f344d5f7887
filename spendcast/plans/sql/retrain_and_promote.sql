-- uses: spend_rows, least_squares
-- Held-out error of a new fit and of model 1004 on the rows that both can score.
, compared AS (
  SELECT label - prediction AS candidate,
         label - (m.intercept
           + CASE WHEN list_position(m.category_labels, address) < len(m.category_labels)
                  THEN m.weights[list_position(m.category_labels, address)] ELSE 0.0 END
           + list_dot_product(m.weights[len(m.category_labels):], nums)) AS current
  FROM scored, saved_models m
  WHERE m.model_id = 1004 AND list_contains(m.category_labels, address))
SELECT CAST(1004 AS BIGINT) AS model_id, COUNT(*) AS n_test,
       sqrt(avg(current * current)) AS current_rmse,
       sqrt(avg(candidate * candidate)) AS candidate_rmse,
       coalesce(sqrt(avg(candidate * candidate)) < sqrt(avg(current * current)), false) AS promoted
FROM compared
