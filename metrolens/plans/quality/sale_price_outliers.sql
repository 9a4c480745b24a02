-- uses: current_sales
SELECT own.geo_id, own.month, own.price, median(near.price::DOUBLE) AS typical_price, count(*)::INT AS neighbour_count
FROM current_sales own
JOIN current_sales near ON near.geo_id = own.geo_id AND abs(date_diff('month', own.month, near.month)) BETWEEN 1 AND 6
WHERE own.price > 0 AND near.price > 0
GROUP BY own.geo_id, own.month, own.price
HAVING neighbour_count >= 4 AND (own.price > 2 * typical_price OR own.price < typical_price / 2)
