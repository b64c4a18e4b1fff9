SELECT code_type,
    CASE
        WHEN code IS NULL OR trim(code, ' ') = '' THEN 'missing'
        WHEN NOT regexp_full_match(trim(code, ' '), '[0-9]+') THEN 'not_numeric'
        WHEN length(trim(code, ' ')) != digits THEN 'wrong_length'
        WHEN code != trim(code, ' ') THEN 'padded'
        ELSE 'ok'
    END AS status,
    count(*) AS business_count, count(DISTINCT code) AS code_count
FROM (
    SELECT 'NAICS' AS code_type, naics AS code, 8 AS digits FROM listing
    UNION ALL SELECT 'SIC', sic, 6 FROM listing
)
GROUP BY code_type, status
