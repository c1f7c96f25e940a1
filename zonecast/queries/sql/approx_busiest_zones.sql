SELECT city, zone, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM market_load
GROUP BY city, zone
QUALIFY estimated_rows * 1000 >= total_rows
