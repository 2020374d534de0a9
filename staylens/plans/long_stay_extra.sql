-- Stays above the tariff's upper length-of-stay bound per tariff year and group:
-- extra days (nights beyond borne_haute) and their amount at the daily rate tarif_exh.
WITH s AS (SELECT DISTINCT finess, cle_rsa, noghs, anseqta, duree FROM rsa),
t AS (SELECT ghs, anseqta, borne_haute, tarif_exh FROM (
        SELECT *, row_number() OVER (PARTITION BY ghs, anseqta ORDER BY seq) AS rn FROM tarifs_ghs)
      WHERE rn = 1),
x AS (SELECT s.anseqta, s.noghs, s.duree - t.borne_haute AS jours, t.tarif_exh
      FROM s JOIN t ON t.ghs = s.noghs AND t.anseqta = s.anseqta
      WHERE s.duree > t.borne_haute)
SELECT anseqta, noghs, CAST(count(*) AS BIGINT) AS n_sejours,
  CAST(sum(jours) AS BIGINT) AS jours_exh,
  CAST(coalesce(sum(jours) FILTER (WHERE tarif_exh IS NULL), 0) AS BIGINT) AS jours_sans_tarif_exh,
  CAST(coalesce(sum(jours * tarif_exh), 0) AS DECIMAL(24,2)) AS montant_exh
FROM x
GROUP BY anseqta, noghs
