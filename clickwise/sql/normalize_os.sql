-- Upper-cased operating system; white space kept.
SELECT impid, upper(os) AS os FROM impressions
