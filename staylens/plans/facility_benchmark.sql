WITH latest AS (
  SELECT * FROM ano
  QUALIFY row_number() OVER (PARTITION BY finess, cle_rsa ORDER BY recu_le DESC, factam DESC, code_retour DESC,
                             cle_chainage DESC, dt_entree DESC NULLS LAST, dt_sortie DESC NULLS LAST) = 1
), stays AS (
  SELECT DISTINCT finess, cle_rsa, ghm, anseqta, duree, schpmsi FROM rsa WHERE rsacmd NOT IN ('28', '90')
), followed AS (
  SELECT s.*, l.cle_chainage AS patient, l.dt_entree AS entree, l.dt_sortie AS sortie
  FROM stays s JOIN latest l ON s.finess = l.finess AND s.cle_rsa = l.cle_rsa
  WHERE l.code_retour = '0' AND regexp_matches(l.cle_chainage, '\S') AND l.dt_sortie IS NOT NULL
), measured AS (
  SELECT finess, ghm, anseqta, 'duree' AS indicateur, duree AS v FROM stays WHERE duree > 0
  UNION ALL
  SELECT finess, ghm, anseqta, 'deces', (schpmsi = '9')::INT FROM stays WHERE schpmsi IS NOT NULL
  UNION ALL
  SELECT finess, ghm, anseqta, 'readmission', EXISTS (
    SELECT 1 FROM followed n WHERE n.patient = f.patient AND n.entree - f.sortie BETWEEN 1 AND 30
      AND (n.finess, n.cle_rsa) <> (f.finess, f.cle_rsa))::INT FROM followed f
), expected AS (SELECT *, avg(v) OVER (PARTITION BY indicateur, ghm, anseqta) AS e FROM measured)
SELECT finess, indicateur, count(*) AS n, sum(v)::BIGINT AS observe, sum(e) AS attendu, sum(v) / nullif(sum(e), 0) AS ratio
FROM expected GROUP BY ALL
