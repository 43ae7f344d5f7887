-- Ordinary least squares with an intercept over the rows of ``usable`` (address, nums,
-- label, part): categories ranked on the training part, one design vector per row
-- (one-hot slots for all but the last category, the numbers, then 1 for the
-- intercept), the normal equations, and their solution by Gauss-Jordan elimination
-- (the matrix is symmetric positive definite).
, cats AS (
  SELECT address, row_number() OVER (ORDER BY COUNT(*) DESC, address) AS idx
  FROM usable WHERE part = 'train' GROUP BY address
), n_cats AS (
  SELECT COUNT(*) AS k FROM cats
), design AS (
  SELECT u.*, c.idx,
         [CASE WHEN c.idx = s THEN 1.0 ELSE 0.0 END FOR s IN range(1, n_cats.k)]
         || u.nums || [1.0] AS f
  FROM usable u LEFT JOIN cats c ON u.address = c.address, n_cats
), by_row AS (
  SELECT f, label, unnest(range(1, len(f) + 1)) AS i FROM design WHERE part = 'train'
), by_cell AS (
  SELECT f, label, i, unnest(range(1, len(f) + 2)) AS j FROM by_row
), cells AS (
  SELECT i, j, fsum(f[i] * CASE WHEN j <= len(f) THEN f[j] ELSE label END) AS v
  FROM by_cell GROUP BY i, j
), augmented AS (
  SELECT list(r ORDER BY i) AS m FROM (SELECT i, list(v ORDER BY j) AS r FROM cells GROUP BY i) t
), eliminate(p, m) AS (
  SELECT 1, m FROM augmented
  UNION ALL
  SELECT p + 1,
         [CASE WHEN i = p THEN [x / m[p][p] FOR x IN m[p]]
               ELSE [m[i][j] - m[i][p] / m[p][p] * m[p][j] FOR j IN range(1, len(m[i]) + 1)] END
          FOR i IN range(1, len(m) + 1)]
  FROM eliminate WHERE p <= len(m)
), solution AS (
  SELECT [r[len(r)] FOR r IN m] AS w FROM eliminate ORDER BY p DESC LIMIT 1
), scored AS (
  SELECT d.*, list_dot_product(d.f, s.w) AS prediction
  FROM design d, solution s
  WHERE d.part = 'test' AND d.idx IS NOT NULL
)
