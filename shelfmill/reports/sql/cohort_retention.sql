WITH first_days AS (
    SELECT customer_sk, min(sold_day) AS first_day FROM sales_lines GROUP BY ALL
), members AS (
    SELECT *, strftime(first_day, '%Y-%m') AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM first_days
)
SELECT cohort_month, date_diff('month', first_day, sold_day)::INTEGER AS months_since,
       count(DISTINCT customer_sk) AS active_count, cohort_size,
       active_count / cohort_size AS retention
FROM sales_lines
JOIN members USING (customer_sk)
WHERE sold_day IS NOT NULL
GROUP BY cohort_month, months_since, cohort_size
