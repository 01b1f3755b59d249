SELECT page_id, provider, url, fetched_at, html
FROM (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn
    FROM provider_pages
)
WHERE rn = 1
