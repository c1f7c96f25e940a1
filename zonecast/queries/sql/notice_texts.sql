SELECT url, fetched_at, count(*)::INT AS page_count,
    trim(regexp_replace(
        string_agg(page_text, ' ' ORDER BY page_no), '[\pZ\t-\r\x{85}]+', ' ', 'g'
    )) AS full_text
FROM (SELECT DISTINCT * FROM notice_pages)
GROUP BY url, fetched_at
HAVING full_text != ''
