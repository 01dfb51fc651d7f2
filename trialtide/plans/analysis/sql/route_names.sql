-- The routes that every per-route summary has a row for.
SELECT unnest(['any', 'article', 'preprint', 'summary']) AS route
