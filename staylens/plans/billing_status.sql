-- Valuation status per stay.
WITH s AS (
  SELECT DISTINCT * FROM rsa
),
latest AS (
  SELECT * EXCLUDE (rn, n) FROM (
    SELECT *, row_number() OVER (PARTITION BY finess, cle_rsa
                                 ORDER BY recu_le DESC, factam DESC, code_retour DESC, cle_chainage DESC,
                                          dt_entree DESC, dt_sortie DESC) AS rn,
           count(*) OVER (PARTITION BY finess, cle_rsa) AS n
    FROM (SELECT DISTINCT * FROM ano))
  WHERE rn = 1
),
st AS (
  SELECT s.finess, s.cle_rsa,
    CASE WHEN s.rsacmd = '90' THEN 'cmd90'
         WHEN s.typesej = 'B' THEN 'inter_etab'
         WHEN s.noghs = '9999' THEN 'ghs9999'
         WHEN l.cle_rsa IS NULL THEN 'no_billing'
         WHEN coalesce(l.factam = '1', false) = false THEN 'not_billable'
         ELSE 'valued' END AS status
  FROM s LEFT JOIN latest l ON l.finess = s.finess AND l.cle_rsa = s.cle_rsa
)
SELECT * FROM st
