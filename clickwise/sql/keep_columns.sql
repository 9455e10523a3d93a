-- The listed columns that exist, in table order.
SELECT appOrSite, label, size FROM impressions
