-- Negatives, all rows and the positive rate.
SELECT count(*) FILTER (WHERE label IS NOT TRUE)::BIGINT AS n_negative,
       count(*)::BIGINT AS n_total,
       (count(*) FILTER (WHERE label))::DOUBLE / count(*) AS positive_rate
FROM impressions
