-- Stays outside major category 90 by entry mode followed by origin, NULL written NA.
SELECT coalesce(echpmsi, 'NA') || coalesce(prov, 'NA') AS mep, CAST(count(*) AS BIGINT) AS n
FROM (SELECT DISTINCT * FROM rsa)
WHERE rsacmd <> '90'
GROUP BY 1
