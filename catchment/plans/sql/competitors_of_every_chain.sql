WITH chains AS (
    SELECT coname, count(*) AS outlets, list(DISTINCT naics) AS naics_set, list(DISTINCT sic) AS sic_set
    FROM listing WHERE coname != '' GROUP BY coname HAVING outlets >= 10
)
SELECT c.coname, outlets,
    count(*) FILTER (list_contains(naics_set, naics) OR list_contains(sic_set, sic)) AS competitors_any,
    count(*) FILTER (list_contains(naics_set, naics) AND list_contains(sic_set, sic)) AS competitors_both
FROM chains c LEFT JOIN listing b ON b.coname IS DISTINCT FROM c.coname
GROUP BY c.coname, outlets
