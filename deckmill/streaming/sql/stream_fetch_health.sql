SELECT date_trunc('hour', fetched_at) AS hour_start, page_kind, count(*) AS fetches,
       count(html) FILTER (status = 200) AS succeeded,
       count(*) FILTER (status IN (429, 500, 502, 503, 504)) AS retryable,
       fetches - succeeded - retryable AS failed
FROM site_pages
GROUP BY hour_start, page_kind
