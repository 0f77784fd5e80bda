SELECT soc_code, region,
       row_number() OVER (PARTITION BY soc_code, region ORDER BY count(*) DESC, employer)::INTEGER AS rank,
       employer, count(*) AS advert_count,
       count(*) / sum(count(*)) OVER (PARTITION BY soc_code, region) AS market_share, avg(pay) AS avg_pay
FROM {{current_adverts}}
WHERE employer IS NOT NULL AND soc_code IS NOT NULL AND region IS NOT NULL
GROUP BY soc_code, region, employer
QUALIFY rank <= 5
