-- uses: spend_rows, least_squares
-- Feature vector of every usable row with a training category: slots, then the four numbers.
SELECT record_id, CAST(f[1:len(f) - 1] AS DOUBLE[]) AS features FROM design WHERE idx IS NOT NULL
