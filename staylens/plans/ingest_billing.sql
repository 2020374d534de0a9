-- Latest billing record per stay and the number of distinct records.
WITH latest_n AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY finess, cle_rsa
                                 ORDER BY recu_le DESC, factam DESC, code_retour DESC, cle_chainage DESC,
                                          dt_entree DESC, dt_sortie DESC) AS rn,
           CAST(count(*) OVER (PARTITION BY finess, cle_rsa) AS BIGINT) AS n_envois
    FROM (SELECT DISTINCT * FROM ano))
  WHERE rn = 1
)
SELECT finess, cle_rsa, cle_chainage, factam, code_retour, dt_entree, dt_sortie, recu_le, n_envois FROM latest_n
