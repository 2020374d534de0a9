-- Rows, copies, orphans, conflicts and NULL keys per facility and table.
WITH d_rsa AS (SELECT *, count(*) AS mult FROM rsa GROUP BY ALL),
v_rsa AS (SELECT finess, cle_rsa, count(*) AS variants FROM d_rsa GROUP BY finess, cle_rsa),
k AS (SELECT DISTINCT finess, cle_rsa FROM rsa),
d_rsa_um AS (SELECT *, count(*) AS mult FROM rsa_um GROUP BY ALL),
d_actes AS (SELECT *, count(*) AS mult FROM actes GROUP BY ALL),
d_das AS (SELECT *, count(*) AS mult FROM das GROUP BY ALL),
d_med AS (SELECT *, count(*) AS mult FROM med GROUP BY ALL),
d_ano AS (SELECT *, count(*) AS mult FROM ano GROUP BY ALL)
SELECT d.finess, 'rsa' AS table_name, CAST(sum(mult) AS BIGINT) AS n_rows,
       CAST(sum(mult) - count(*) AS BIGINT) AS n_copies, CAST(0 AS BIGINT) AS n_orphans,
       CAST(coalesce(sum(mult) FILTER (WHERE v.variants >= 2), 0) AS BIGINT) AS n_conflicts,
       CAST(coalesce(sum(mult) FILTER (WHERE d.finess IS NULL OR d.cle_rsa IS NULL), 0) AS BIGINT) AS n_null_key
FROM d_rsa d LEFT JOIN v_rsa v ON v.finess = d.finess AND v.cle_rsa = d.cle_rsa
GROUP BY d.finess
UNION ALL
SELECT d.finess, 'rsa_um', CAST(sum(mult) AS BIGINT), CAST(sum(mult) - count(*) AS BIGINT),
       CAST(coalesce(sum(mult) FILTER (WHERE k.cle_rsa IS NULL), 0) AS BIGINT), CAST(0 AS BIGINT),
       CAST(coalesce(sum(mult) FILTER (WHERE d.finess IS NULL OR d.cle_rsa IS NULL), 0) AS BIGINT)
FROM d_rsa_um d LEFT JOIN k ON k.finess = d.finess AND k.cle_rsa = d.cle_rsa
GROUP BY d.finess
UNION ALL
SELECT d.finess, 'actes', CAST(sum(mult) AS BIGINT), CAST(sum(mult) - count(*) AS BIGINT),
       CAST(coalesce(sum(mult) FILTER (WHERE k.cle_rsa IS NULL), 0) AS BIGINT), CAST(0 AS BIGINT),
       CAST(coalesce(sum(mult) FILTER (WHERE d.finess IS NULL OR d.cle_rsa IS NULL), 0) AS BIGINT)
FROM d_actes d LEFT JOIN k ON k.finess = d.finess AND k.cle_rsa = d.cle_rsa
GROUP BY d.finess
UNION ALL
SELECT d.finess, 'das', CAST(sum(mult) AS BIGINT), CAST(sum(mult) - count(*) AS BIGINT),
       CAST(coalesce(sum(mult) FILTER (WHERE k.cle_rsa IS NULL), 0) AS BIGINT), CAST(0 AS BIGINT),
       CAST(coalesce(sum(mult) FILTER (WHERE d.finess IS NULL OR d.cle_rsa IS NULL), 0) AS BIGINT)
FROM d_das d LEFT JOIN k ON k.finess = d.finess AND k.cle_rsa = d.cle_rsa
GROUP BY d.finess
UNION ALL
SELECT d.finess, 'med', CAST(sum(mult) AS BIGINT), CAST(sum(mult) - count(*) AS BIGINT),
       CAST(coalesce(sum(mult) FILTER (WHERE k.cle_rsa IS NULL), 0) AS BIGINT), CAST(0 AS BIGINT),
       CAST(coalesce(sum(mult) FILTER (WHERE d.finess IS NULL OR d.cle_rsa IS NULL), 0) AS BIGINT)
FROM d_med d LEFT JOIN k ON k.finess = d.finess AND k.cle_rsa = d.cle_rsa
GROUP BY d.finess
UNION ALL
SELECT d.finess, 'ano', CAST(sum(mult) AS BIGINT), CAST(sum(mult) - count(*) AS BIGINT),
       CAST(coalesce(sum(mult) FILTER (WHERE k.cle_rsa IS NULL), 0) AS BIGINT), CAST(0 AS BIGINT),
       CAST(coalesce(sum(mult) FILTER (WHERE d.finess IS NULL OR d.cle_rsa IS NULL), 0) AS BIGINT)
FROM d_ano d LEFT JOIN k ON k.finess = d.finess AND k.cle_rsa = d.cle_rsa
GROUP BY d.finess
