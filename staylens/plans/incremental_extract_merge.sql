-- Per stay with a key, the row of its latest extract.
SELECT finess, annee, mois, cle_rsa, ghm, anseqta, noghs, duree FROM (
  SELECT *, row_number() OVER (PARTITION BY finess, cle_rsa ORDER BY annee DESC, mois DESC) AS rn
  FROM (SELECT DISTINCT * FROM rsa WHERE finess IS NOT NULL AND cle_rsa IS NOT NULL)
) WHERE rn = 1
