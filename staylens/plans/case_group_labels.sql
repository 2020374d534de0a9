-- Stays per case group and tariff year with that year's hierarchy.
WITH c AS (
  SELECT ghm, anseqta, CAST(count(*) AS BIGINT) AS n
  FROM (SELECT DISTINCT finess, cle_rsa, ghm, anseqta FROM rsa)
  GROUP BY ghm, anseqta
),
g AS (SELECT DISTINCT ghm, anseqta, domaine, libelle FROM ghm_groups)
SELECT c.ghm, c.anseqta, c.n, g.domaine, g.libelle
FROM c LEFT JOIN g ON c.ghm = g.ghm AND c.anseqta = g.anseqta
