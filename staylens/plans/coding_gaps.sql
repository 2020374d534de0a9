WITH latest AS (
  SELECT * FROM ano
  QUALIFY row_number() OVER (PARTITION BY finess, cle_rsa ORDER BY recu_le DESC, factam DESC, code_retour DESC,
                             cle_chainage DESC, dt_entree DESC NULLS LAST, dt_sortie DESC NULLS LAST) = 1
), stays AS (
  SELECT DISTINCT r.finess, r.cle_rsa, r.dp, r.dr, l.cle_chainage AS patient, l.dt_entree AS entree, l.dt_sortie AS sortie
  FROM rsa r JOIN latest l ON r.finess = l.finess AND r.cle_rsa = l.cle_rsa
  WHERE r.rsacmd NOT IN ('28', '90') AND l.code_retour = '0' AND regexp_matches(l.cle_chainage, '\S')
    AND l.dt_sortie IS NOT NULL
), diags AS (
  SELECT finess, cle_rsa, dp AS diag FROM stays UNION SELECT finess, cle_rsa, dr FROM stays
  UNION SELECT finess, cle_rsa, diag FROM das
), coded AS (
  SELECT s.*, p.prefixe, d.diag FROM stays s JOIN diags d ON s.finess = d.finess AND s.cle_rsa = d.cle_rsa
  JOIN (SELECT unnest(['E10', 'E11', 'E66', 'I10', 'J44', 'N18']) AS prefixe) p ON starts_with(d.diag, p.prefixe)
)
SELECT s.finess, s.cle_rsa, c.prefixe, count(DISTINCT (c.finess, c.cle_rsa)) AS n_sejours,
       max(c.sortie) AS derniere_sortie, list_sort(list(DISTINCT c.diag)) AS diags
FROM stays s JOIN coded c ON s.patient = c.patient AND s.entree - c.sortie BETWEEN 1 AND 365
WHERE NOT EXISTS (SELECT 1 FROM coded o WHERE o.finess = s.finess AND o.cle_rsa = s.cle_rsa AND o.prefixe = c.prefixe)
  AND (s.finess, s.cle_rsa) <> (c.finess, c.cle_rsa)
GROUP BY ALL
