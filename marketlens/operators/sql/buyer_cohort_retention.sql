-- Persons of each first-purchase month who bought again in later months.
WITH bought AS (
    SELECT DISTINCT customer_unique_id, date_trunc('month', order_purchase_timestamp) AS month
    FROM market_orders JOIN order_customers USING (customer_id)
), cohorts AS (
    SELECT customer_unique_id, min(month) AS cohort FROM bought GROUP BY customer_unique_id
), sizes AS (
    SELECT cohort, count(*) AS cohort_size FROM cohorts GROUP BY cohort
)
SELECT CAST(year(cohort) AS INTEGER) AS cohort_year, CAST(month(cohort) AS INTEGER) AS cohort_month,
       CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since,
       count(*) AS nb_persons, any_value(cohort_size) AS cohort_size, count(*) / any_value(cohort_size) AS retention
FROM bought JOIN cohorts USING (customer_unique_id) JOIN sizes USING (cohort)
GROUP BY cohort, month
