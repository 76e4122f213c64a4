-- Cities of the jobs-by-city model with at least :min_jobs postings.
SELECT city, country, rank, num_of_jobs
FROM jobs_by_city
WHERE num_of_jobs >= :min_jobs
