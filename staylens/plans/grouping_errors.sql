-- Occurrences and distinct stays per error code over valid, once-per-file lines.
WITH l AS (SELECT DISTINCT fichier, ligne FROM leg_text),
p AS (
  SELECT list_transform(string_split(regexp_replace(ligne, '[\r\s]+$', ''), ';'), lambda x: trim(x)) AS f0
  FROM l
),
q AS (SELECT CASE WHEN len(f0) > 0 AND f0[len(f0)] = '' THEN f0[1:len(f0) - 1] ELSE f0 END AS f FROM p),
v AS (
  SELECT f FROM q
  WHERE len(f) >= 3 AND regexp_full_match(f[3], '[0-9]+')
    AND len(f) = 3 + TRY_CAST(f[3] AS BIGINT) AND NOT list_contains(f, '')
),
e AS (SELECT f[1] AS finess, f[2] AS cle_rsa, unnest(f[4:]) AS eg FROM v)
SELECT eg, CAST(count(*) AS BIGINT) AS nb_erreurs,
       CAST(count(DISTINCT (finess, cle_rsa)) AS BIGINT) AS nb_sejours
FROM e
GROUP BY eg
