-- Counted stays per facility, and those of a patient admitted again 1 to 30 days after discharge.
WITH latest AS (
  SELECT * FROM ano
  QUALIFY row_number() OVER (PARTITION BY finess, cle_rsa ORDER BY recu_le DESC, factam DESC, code_retour DESC,
                             cle_chainage DESC, dt_entree DESC NULLS LAST, dt_sortie DESC NULLS LAST) = 1),
counted AS (
  SELECT DISTINCT finess, cle_rsa, cle_chainage, dt_entree, dt_sortie
  FROM rsa JOIN latest USING (finess, cle_rsa)
  WHERE rsacmd NOT IN ('28', '90') AND code_retour = '0' AND trim(cle_chainage) <> '' AND dt_sortie IS NOT NULL),
followed AS (
  SELECT a.finess, a.cle_rsa, count(b.finess) > 0 AS again, coalesce(bool_or(b.finess <> a.finess), false) AS elsewhere
  FROM counted a LEFT JOIN counted b
    ON a.cle_chainage = b.cle_chainage AND (a.finess, a.cle_rsa) <> (b.finess, b.cle_rsa)
   AND b.dt_entree - a.dt_sortie BETWEEN 1 AND 30
  GROUP BY a.finess, a.cle_rsa)
SELECT finess, count(*) AS n, count(*) FILTER (WHERE again) AS n_readmis,
       count(*) FILTER (WHERE elsewhere) AS n_ailleurs, count(*) FILTER (WHERE again) / count(*) AS taux
FROM followed GROUP BY finess
