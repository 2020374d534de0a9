-- Stays per tariff year and group below, within and above the tariff's length-of-stay bounds.
WITH s AS (SELECT DISTINCT finess, cle_rsa, noghs, anseqta, duree FROM rsa),
t AS (SELECT ghs, anseqta, borne_basse, borne_haute FROM (
        SELECT *, row_number() OVER (PARTITION BY ghs, anseqta ORDER BY seq) AS rn FROM tarifs_ghs)
      WHERE rn = 1),
j AS (SELECT s.*, t.borne_basse, t.borne_haute FROM s LEFT JOIN t ON t.ghs = s.noghs AND t.anseqta = s.anseqta)
SELECT anseqta, noghs, CAST(count(*) AS BIGINT) AS n,
  CAST(count(*) FILTER (WHERE borne_basse IS NOT NULL AND duree IS NOT NULL AND duree < borne_basse) AS BIGINT) AS n_sous_borne_basse,
  CAST(count(*) FILTER (WHERE borne_basse IS NOT NULL AND duree IS NOT NULL AND duree >= borne_basse AND duree <= borne_haute) AS BIGINT) AS n_entre_bornes,
  CAST(count(*) FILTER (WHERE borne_basse IS NOT NULL AND duree IS NOT NULL AND duree > borne_haute) AS BIGINT) AS n_sur_borne_haute,
  CAST(count(*) FILTER (WHERE borne_basse IS NULL OR duree IS NULL) AS BIGINT) AS n_hors_tarif
FROM j
GROUP BY anseqta, noghs
