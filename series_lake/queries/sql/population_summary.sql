-- uses: figures
SELECT feed, count(*) AS n_years, min(year) AS first_year, max(year) AS last_year,
       avg(population) AS mean_population, stddev_samp(population) AS stddev_population,
       pow(arg_max(population, year) / arg_min(population, year), 1 / nullif(last_year::BIGINT - first_year, 0))
           AS growth_factor
FROM (
    SELECT feed, year, max(population) AS population
    FROM figures
    WHERE is_newest AND year IS NOT NULL AND population > 0
    GROUP BY feed, year
)
GROUP BY feed
