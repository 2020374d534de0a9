-- The ad hoc cohort: E66 as associated diagnosis, 28Z groups, no night, ages 59-89, no C diagnosis.
WITH s AS (SELECT DISTINCT finess, cle_rsa, ghm, duree, agean, dp, dr FROM rsa),
dg AS (
  SELECT DISTINCT * FROM (
    SELECT finess, cle_rsa, 1 AS position, dp AS diag FROM s WHERE dp IS NOT NULL AND dp <> ''
    UNION ALL SELECT finess, cle_rsa, 2, dr FROM s WHERE dr IS NOT NULL AND dr <> ''
    UNION ALL SELECT d.finess, d.cle_rsa, 5, d.diag FROM das d
    WHERE d.diag IS NOT NULL AND d.diag <> ''
      AND EXISTS (SELECT 1 FROM s WHERE s.finess = d.finess AND s.cle_rsa = d.cle_rsa))
),
dl AS (SELECT finess, cle_rsa, list({'position': position, 'diag': diag} ORDER BY position, diag) AS diags
       FROM dg GROUP BY finess, cle_rsa),
al AS (SELECT finess, cle_rsa, list(cdccam ORDER BY cdccam) AS actes FROM actes GROUP BY finess, cle_rsa),
p AS (
  SELECT s.finess, s.cle_rsa, s.ghm, s.duree, s.agean,
         coalesce(dl.diags, []::STRUCT(position INTEGER, diag VARCHAR)[]) AS diags,
         coalesce(al.actes, []::VARCHAR[]) AS actes
  FROM s LEFT JOIN dl ON dl.finess = s.finess AND dl.cle_rsa = s.cle_rsa
         LEFT JOIN al ON al.finess = s.finess AND al.cle_rsa = s.cle_rsa
)
SELECT finess, cle_rsa, duree, ghm, actes FROM p
WHERE len(list_filter(diags, lambda d: d.position IN (5) AND starts_with(d.diag, 'E66'))) > 0
  AND starts_with(ghm, '28Z') AND duree <= 0 AND agean >= 59 AND agean <= 89
  AND len(list_filter(diags, lambda d: starts_with(d.diag, 'C'))) = 0
