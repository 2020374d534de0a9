-- Revenue of valued stays per component.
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
),
v AS (
  SELECT st.finess, st.cle_rsa, st.status,
    CASE WHEN st.status = 'valued' THEN p.base ELSE 0.00 END::DECIMAL(14,2) AS base,
    CASE WHEN st.status = 'valued' THEN p.supp_nn1 ELSE 0.00 END::DECIMAL(14,2) AS supp_nn1,
    CASE WHEN st.status = 'valued' THEN p.supp_nn2 ELSE 0.00 END::DECIMAL(14,2) AS supp_nn2,
    CASE WHEN st.status = 'valued' THEN p.supp_nn3 ELSE 0.00 END::DECIMAL(14,2) AS supp_nn3,
    CASE WHEN st.status = 'valued' THEN p.total ELSE 0.00 END::DECIMAL(14,2) AS total,
    st.status = 'valued' AND p.tariff_missing AS tariff_missing
  FROM st JOIN p ON p.finess = st.finess AND p.cle_rsa = st.cle_rsa
)
SELECT component, CAST(coalesce(amount, 0) AS DECIMAL(24,2)) AS amount FROM (
  SELECT 1 AS o, 'base' AS component, sum(base) AS amount FROM v WHERE status = 'valued'
  UNION ALL SELECT 2, 'supp_nn1', sum(supp_nn1) FROM v WHERE status = 'valued'
  UNION ALL SELECT 3, 'supp_nn2', sum(supp_nn2) FROM v WHERE status = 'valued'
  UNION ALL SELECT 4, 'supp_nn3', sum(supp_nn3) FROM v WHERE status = 'valued')
ORDER BY o
