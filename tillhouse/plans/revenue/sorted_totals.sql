SELECT item_category, currency, list(total ORDER BY total) AS totals
FROM sales
GROUP BY ALL
