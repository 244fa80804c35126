-- uses: build_analysis_dataset
SELECT code, 2 * floor(round(t_12m, 6) / 2)::INT AS band, count(*) AS households,
       sum(weight) AS population,
       sum(weight) / sum(sum(weight)) OVER (PARTITION BY code) AS population_share,
       sum(weight * poor_300ln) / sum(weight) AS poverty_rate,
       sum(weight * welf_ppp_2021) / sum(weight) AS mean_welfare
FROM build_analysis_dataset
WHERE weight > 0 AND welf_ppp_2021 IS NOT NULL AND t_12m IS NOT NULL
GROUP BY code, band
