-- Per model: counted rows, accuracy, weighted precision and recall, confusion counts.
WITH r AS (
  SELECT model, label, prediction FROM holdout_scores WHERE label IS NOT NULL AND prediction IS NOT NULL
), n AS (SELECT model, label AS c, count(*) AS n_c FROM r GROUP BY ALL),
m AS (SELECT model, prediction AS c, count(*) AS m_c FROM r GROUP BY ALL),
t AS (SELECT model, label AS c, count(*) AS tp_c FROM r WHERE label = prediction GROUP BY ALL),
wp AS (SELECT n.model, sum(n.n_c * coalesce(t.tp_c::DOUBLE / m.m_c, 0.0)) AS s
       FROM n LEFT JOIN m USING (model, c) LEFT JOIN t USING (model, c) GROUP BY n.model)
SELECT r.model, count(*)::BIGINT AS "rows",
       avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END)::DOUBLE AS accuracy,
       (any_value(wp.s) / count(*))::DOUBLE AS weighted_precision,
       avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END)::DOUBLE AS weighted_recall,
       count(*) FILTER (WHERE label = 0 AND prediction = 0)::BIGINT AS n_0_0,
       count(*) FILTER (WHERE label = 0 AND prediction = 1)::BIGINT AS n_0_1,
       count(*) FILTER (WHERE label = 1 AND prediction = 0)::BIGINT AS n_1_0,
       count(*) FILTER (WHERE label = 1 AND prediction = 1)::BIGINT AS n_1_1
FROM r JOIN wp USING (model) GROUP BY r.model
