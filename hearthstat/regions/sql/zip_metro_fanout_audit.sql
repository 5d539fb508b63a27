WITH listed AS (
    SELECT region_id, zip_code, count(*) AS n_lookup_rows,
           count(DISTINCT nullif(metro, '[not in a CBSA]')) AS n_metros
    FROM zip_level_regions
    JOIN zip_metro ON zip = zip_code::BIGINT
    GROUP BY region_id, zip_code
    HAVING count(*) > 1
)
SELECT region_id, zip_code, n_lookup_rows, n_metros,
       count(indicator_id) AS n_observations,
       count(indicator_id) * (n_lookup_rows - 1) AS n_extra_rows
FROM listed
LEFT JOIN (SELECT * FROM observations JOIN indicators USING (indicator_id)) USING (region_id)
GROUP BY region_id, zip_code, n_lookup_rows, n_metros
