-- uses: spend_rows, least_squares
-- Held-out error of the spend model fitted on the training part.
SELECT (SELECT COUNT(*) FROM usable WHERE part = 'train') AS n_train,
       (SELECT COUNT(*) FROM scored) AS n_test,
       (SELECT COUNT(*) FROM design WHERE part = 'test' AND idx IS NULL) AS n_rejected,
       (SELECT avg((label - prediction) * (label - prediction)) FROM scored) AS test_mse,
       (SELECT sqrt(avg((label - prediction) * (label - prediction))) FROM scored) AS test_rmse
