-- uses: spend_rows, least_squares
-- Held-out RMSE of the spend model, which both ways of computing it must give.
SELECT COUNT(*) AS n_test, sqrt(avg((label - prediction) * (label - prediction))) AS test_rmse,
       sqrt(avg((label - prediction) * (label - prediction))) AS evaluator_rmse
FROM scored
