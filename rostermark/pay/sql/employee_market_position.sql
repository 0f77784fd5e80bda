WITH offers AS (SELECT soc_code, region, pay FROM {{current_adverts}} WHERE pay IS NOT NULL),
counted AS (
    SELECT employee_id, soc_code, region, salary, count(pay) AS offered, count(*) FILTER (pay > salary) AS better
    FROM {{distinct_staff}} LEFT JOIN offers USING (soc_code, region)
    GROUP BY ALL
)
SELECT employee_id, offered AS market_adverts,
       CASE WHEN salary IS NOT NULL THEN better END AS better_paid_adverts,
       better_paid_adverts / nullif(offered, 0) AS better_paid_ratio,
       CASE WHEN median_salary > 0 THEN salary / median_salary END AS compa_ratio
FROM counted LEFT JOIN salary_benchmarks USING (soc_code, region)
