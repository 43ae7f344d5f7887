-- uses: spend_rows, least_squares
-- Test rows the spend model misses by more than three times its test RMSE.
, rmse AS (SELECT sqrt(avg((label - prediction) * (label - prediction))) AS r FROM scored)
SELECT record_id, address, label, prediction, label - prediction AS residual
FROM scored, rmse
WHERE abs(label - prediction) > 3 * r
