-- Forest rows with the label indexed by descending count (ties by text) and the
-- prediction mapped back to the label text.
WITH r AS (SELECT * FROM holdout_scores WHERE model = 'forest' AND label IS NOT NULL),
d AS (
  SELECT t, (row_number() OVER (ORDER BY n DESC, t) - 1)::DOUBLE AS idx
  FROM (SELECT CAST(label AS VARCHAR) AS t, count(*) AS n FROM r GROUP BY 1)
)
SELECT r.impid, r.label, d1.idx AS indexedLabel, r.prediction, d2.t AS predictedLabel
FROM r JOIN d d1 ON CAST(r.label AS VARCHAR) = d1.t LEFT JOIN d d2 ON r.prediction = d2.idx
