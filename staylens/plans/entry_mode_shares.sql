-- Entry mode crossed with cdpu, with each cell's share of the grand total.
WITH c AS (
  SELECT coalesce(echpmsi, 'NA') || coalesce(prov, 'NA') AS mep, cdpu, CAST(count(*) AS BIGINT) AS n
  FROM (SELECT DISTINCT * FROM rsa)
  WHERE rsacmd <> '90'
  GROUP BY 1, 2
)
SELECT mep, cdpu, n, CAST(n AS DOUBLE) / sum(n) OVER () AS p FROM c
