SELECT layer_name, count(*) AS row_count,
    count(*) FILTER (feature_id IS NULL OR feature_id = '') AS missing_ids,
    count(*) FILTER (regexp_matches(feature_id, '[^0-9]')) AS non_numeric_ids,
    count(nullif(feature_id, '')) - count(DISTINCT nullif(feature_id, '')) AS repeated_ids,
    CASE
        WHEN non_numeric_ids > 0 THEN 'non_numeric'
        WHEN missing_ids > 0 THEN 'missing'
        WHEN repeated_ids > 0 THEN 'repeated'
        ELSE 'ok'
    END AS verdict
FROM uploaded_features GROUP BY layer_name
