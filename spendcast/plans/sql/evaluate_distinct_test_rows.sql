-- uses: spend_rows, least_squares
-- Held-out error over distinct test records.
, distinct_test AS (
  SELECT DISTINCT ON (record_id) record_id, idx, label, f FROM design WHERE part = 'test')
SELECT COUNT(*) FILTER (WHERE idx IS NOT NULL) AS n_test_records,
       COUNT(*) FILTER (WHERE idx IS NULL) AS n_rejected_records,
       avg(CASE WHEN idx IS NOT NULL THEN (label - list_dot_product(f, w)) * (label - list_dot_product(f, w)) END) AS test_mse,
       sqrt(avg(CASE WHEN idx IS NOT NULL THEN (label - list_dot_product(f, w)) * (label - list_dot_product(f, w)) END)) AS test_rmse
FROM distinct_test, solution
