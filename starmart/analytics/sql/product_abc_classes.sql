WITH catalog AS (
    SELECT product_key, product_id, coalesce(sum(total_amount), 0)::DECIMAL(22, 2) AS revenue
    FROM dim_product
    LEFT JOIN fact_sales USING (product_key)
    GROUP BY ALL
), ranked AS (
    SELECT product_key, row_number() OVER best AS position,
           sum(revenue) OVER best AS so_far, sum(revenue) OVER () AS earned
    FROM catalog
    WHERE revenue > 0
    WINDOW best AS (ORDER BY revenue DESC, product_key)
)
SELECT product_id, revenue, position, so_far / earned AS cumulative_share,
       if(100 * (so_far - revenue) < 80 * earned, 'A',
          if(100 * (so_far - revenue) < 95 * earned, 'B', 'C')) AS abc_class
FROM catalog
LEFT JOIN ranked USING (product_key)
