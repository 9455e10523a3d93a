-- Size array rendered as '[a,b]' without spaces; null elements as 'null'.
SELECT impid,
       CASE WHEN size IS NULL THEN NULL
            ELSE '[' || array_to_string(list_transform(size, lambda x: coalesce(CAST(x AS VARCHAR), 'null')), ',') || ']'
       END AS size
FROM impressions
