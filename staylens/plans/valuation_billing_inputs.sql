-- The latest billing record of each stay, as valuation reads it.
SELECT finess, cle_rsa, factam, code_retour, recu_le, n_envois FROM (
  SELECT *, row_number() OVER (PARTITION BY finess, cle_rsa
                               ORDER BY recu_le DESC, factam DESC, code_retour DESC, cle_chainage DESC,
                                        dt_entree DESC, dt_sortie DESC) AS rn,
         CAST(count(*) OVER (PARTITION BY finess, cle_rsa) AS BIGINT) AS n_envois
  FROM (SELECT DISTINCT * FROM ano))
WHERE rn = 1
