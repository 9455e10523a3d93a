-- Rows per (label, prediction) over every pair of occurring classes, zeros included.
WITH r AS (
  SELECT label, prediction FROM holdout_scores
  WHERE model = 'logistic' AND label IS NOT NULL AND prediction IS NOT NULL
), cls AS (SELECT label AS c FROM r UNION SELECT prediction FROM r)
SELECT a.c AS label, b.c AS prediction,
       (SELECT count(*) FROM r WHERE r.label = a.c AND r.prediction = b.c)::BIGINT AS "rows"
FROM cls a, cls b
