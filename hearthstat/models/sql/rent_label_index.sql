SELECT feature,
       (row_number() OVER (PARTITION BY feature ORDER BY label IS NULL, sum(n) DESC, label) - 1)
           ::INTEGER AS label_index,
       label, sum(n)::BIGINT AS n_rows
FROM (
    SELECT feature, label, 1 AS n FROM rent_labels
    UNION ALL
    SELECT unnest(['indicator_id', 'zip_code', 'state', 'county', 'city', 'category']), NULL, 0
)
GROUP BY feature, label
