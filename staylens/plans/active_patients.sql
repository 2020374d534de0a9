WITH latest AS (
  SELECT finess, cle_rsa, max(struct_pack(recu_le, factam, code_retour, cle_chainage)) AS w FROM ano GROUP BY ALL
), seen AS (
  SELECT DISTINCT unnest([r.finess, 'TOUS']) AS finess, r.ansor, r.moissor, l.w.cle_chainage AS patient,
         r.ansor::INT * 12 + r.moissor::INT AS m
  FROM rsa r JOIN latest l ON r.finess = l.finess AND r.cle_rsa = l.cle_rsa
  WHERE r.rsacmd <> '90' AND l.w.code_retour = '0' AND regexp_matches(l.w.cle_chainage, '\S')
    AND regexp_full_match(r.ansor, '[0-9]{4}') AND regexp_full_match(r.moissor, '0[1-9]|1[0-2]')
), months AS (SELECT DISTINCT finess, ansor, moissor, m FROM seen)
SELECT o.finess, o.ansor, o.moissor,
       count(DISTINCT s.patient) FILTER (s.m = o.m) AS n_mois,
       count(DISTINCT s.patient) FILTER (s.ansor = o.ansor) AS n_annee,
       count(DISTINCT s.patient) FILTER (s.m > o.m - 12) AS n_12mois,
       count(DISTINCT s.patient) - count(DISTINCT s.patient) FILTER (s.m < o.m) AS n_nouveaux
FROM months o JOIN seen s ON s.finess = o.finess AND s.m <= o.m
GROUP BY ALL
