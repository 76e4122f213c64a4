-- Postings per resolved city and country, with the listing's population figures.
-- Counts are aggregated before they meet the population rows.
WITH counts AS (
  SELECT city, country, count(*) AS num_of_jobs
  FROM IDENTIFIER(:jobs_table)
  WHERE city IS NOT NULL AND country IS NOT NULL
  GROUP BY city, country
)
SELECT p.population, p.pop2024, p.pop2023, p.city, p.country, p.growthrate, p.type, p.rank,
       c.num_of_jobs
FROM counts AS c
JOIN IDENTIFIER(:population_table) AS p
  ON c.city = p.city AND c.country = p.country
