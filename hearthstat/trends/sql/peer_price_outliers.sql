WITH distinct_prices AS (
    SELECT DISTINCT indicator_id, metro, region_id, date, value, year
    FROM panel_values
    WHERE category IN ('Rentals', 'Home values') AND metro IS NOT NULL AND date IS NOT NULL
), centred AS (
    SELECT *, median(value) OVER peers AS peer_median, count(*) OVER peers AS n_peers
    FROM distinct_prices
    WINDOW peers AS (PARTITION BY indicator_id, metro, year)
), spread AS (
    SELECT *,
           median(abs(value - peer_median)) OVER (PARTITION BY indicator_id, metro, year)
               AS peer_mad
    FROM centred
)
SELECT indicator_id, metro, region_id, date, value, peer_median, peer_mad, n_peers,
       (value - peer_median) / peer_mad AS score
FROM spread
WHERE n_peers >= 10 AND peer_mad > 0 AND abs(value - peer_median) > 6 * peer_mad
