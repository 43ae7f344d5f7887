-- uses: spend_rows, least_squares
-- Held-out error of the spend model per country.
SELECT address, COUNT(*) AS n_test,
       sqrt(avg((label - prediction) * (label - prediction))) AS test_rmse,
       avg(label - prediction) AS mean_error
FROM scored GROUP BY address
