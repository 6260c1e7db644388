-- Monthly sales of one year by the city where each customer lives now.
-- Facts are summed per customer and month first, so only those sums meet the
-- customer and city tables.
WITH spent AS (
  SELECT id_customer,
         CAST(id_date DIV 100 % 100 AS TINYINT) AS month,
         SUM(total_amount) AS amount
  FROM fact_invoices
  WHERE id_date BETWEEN :year * 10000 AND :year * 10000 + 9999
  GROUP BY ALL
),
homes AS (
  SELECT id_customer, city
  FROM dim_customer JOIN dim_location USING (id_location)
)
SELECT CAST(:year AS SMALLINT) AS year,
       month,
       city AS region,
       CAST(SUM(amount) AS DECIMAL(24, 2)) AS total_sales
FROM spent JOIN homes USING (id_customer)
GROUP BY month, city
ORDER BY month, collate(city, 'UNICODE_CI'), city
