-- Stays outside major category 90 by exit mode followed by destination, NULL written NA.
SELECT coalesce(schpmsi, 'NA') || coalesce(dest, 'NA') AS msd, CAST(count(*) AS BIGINT) AS n
FROM (SELECT DISTINCT * FROM rsa)
WHERE rsacmd <> '90'
GROUP BY 1
