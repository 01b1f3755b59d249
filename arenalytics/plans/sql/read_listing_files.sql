WITH e AS (
    SELECT l.file_id, l.provider, l.scraped_at, j.key AS key,
           CASE WHEN j.type = 'ARRAY' THEN CAST(j.value AS JSON[]) ELSE [j.value] END AS items
    FROM provider_listings l, json_each(l.body) j
)
SELECT file_id, provider, scraped_at, key,
       list_transform(items, lambda x: (CASE WHEN x IS NULL OR json_type(x) = 'NULL' THEN NULL WHEN json_type(x) = 'VARCHAR' THEN json_extract_string(x, '$') ELSE CAST(x AS VARCHAR) END)) AS slots
FROM e
