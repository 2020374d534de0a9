-- One row per code of every valid grouping-error line, lines repeated in a file parsed separately.
WITH p AS (
  SELECT fichier, ligne_no,
         list_transform(string_split(regexp_replace(ligne, '[\r\s]+$', ''), ';'), lambda x: trim(x)) AS f0
  FROM leg_text
),
q AS (SELECT fichier, ligne_no,
             CASE WHEN len(f0) > 0 AND f0[len(f0)] = '' THEN f0[1:len(f0) - 1] ELSE f0 END AS f FROM p),
v AS (
  SELECT * FROM q
  WHERE len(f) >= 3 AND regexp_full_match(f[3], '[0-9]+')
    AND len(f) = 3 + TRY_CAST(f[3] AS BIGINT) AND NOT list_contains(f, '')
)
SELECT fichier, ligne_no, f[1] AS finess, f[2] AS cle_rsa, CAST(r.rang AS INTEGER) AS rang, f[3 + r.rang] AS eg
FROM v, LATERAL (SELECT unnest(range(1, len(f) - 2)) AS rang) r
