SELECT soc_code, posted_on + age::INTEGER AS day, count(*) AS active_adverts,
       count(*) FILTER (age = 0) AS new_adverts, avg(pay) AS avg_active_pay
FROM (SELECT soc_code, posted_on, pay, unnest(range(91)) AS age
      FROM {{current_adverts}} SEMI JOIN occupations USING (soc_code)
      WHERE posted_on IS NOT NULL)
GROUP BY ALL
