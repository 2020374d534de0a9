-- Base tariff and neonatal supplements per stay, k = 1.
WITH s AS (
  SELECT DISTINCT * FROM rsa
),
t AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ghs, anseqta ORDER BY seq) AS rn FROM tarifs_ghs)
  WHERE rn = 1
),
r AS (
  SELECT anseqta, CAST(coalesce(nn1, 0) AS DECIMAL(12,2)) AS nn1, CAST(coalesce(nn2, 0) AS DECIMAL(12,2)) AS nn2,
         CAST(coalesce(nn3, 0) AS DECIMAL(12,2)) AS nn3, CAST(coalesce(rea, 0) AS DECIMAL(12,2)) AS rea
  FROM tarifs_supp
),
p0 AS (
  SELECT s.finess, s.cle_rsa,
    CAST(round(coalesce(t.tarif_base, 0), 2) AS DECIMAL(14,2)) AS base,
    CAST(round(coalesce(s.nbsupnn1, 0) * coalesce(r.nn1, 0), 2) AS DECIMAL(14,2)) AS supp_nn1,
    CAST(round(coalesce(s.nbsupnn2, 0) * coalesce(r.nn2, 0), 2) AS DECIMAL(14,2)) AS supp_nn2,
    CAST(round(coalesce(s.nbsupnn3, 0) * coalesce(r.nn3, 0), 2) AS DECIMAL(14,2)) AS supp_nn3,
    t.tarif_base IS NULL AS tariff_missing
  FROM s LEFT JOIN t ON t.ghs = s.noghs AND t.anseqta = s.anseqta
         LEFT JOIN r ON r.anseqta = s.anseqta
),
p AS (
  SELECT finess, cle_rsa, base, supp_nn1, supp_nn2, supp_nn3,
    CAST(base + supp_nn1 + supp_nn2 + supp_nn3 AS DECIMAL(14,2)) AS total, tariff_missing FROM p0
)
SELECT * FROM p
