SELECT city,
       first(region ORDER BY priority DESC, region) AS region,
       max(priority) AS priority,
       count(*) AS entries,
       count(DISTINCT region) > 1 AS conflicting
FROM city_regions
GROUP BY city
