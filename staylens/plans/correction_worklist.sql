-- Every reason to correct a stay, with the original admission and unit record numbers.
WITH stays AS (SELECT DISTINCT finess, cle_rsa, rsacmd, ghm, ansor || moissor AS periode FROM rsa),
latest AS (
  SELECT finess, cle_rsa, code_retour FROM ano
  QUALIFY row_number() OVER (PARTITION BY finess, cle_rsa ORDER BY recu_le DESC, factam DESC, code_retour DESC) = 1),
fields AS (
  SELECT list_transform(string_split(regexp_replace(regexp_replace(ligne, '\s+$', ''), ';$', ''), ';'),
                        lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS f FROM leg_text),
errors AS (
  SELECT f[1] AS finess, f[2] AS cle_rsa, unnest(f[4:]) AS eg FROM fields
  WHERE len(f) >= 3 AND regexp_full_match(f[3], '[0-9]+') AND len(f) - 3 = try_cast(f[3] AS BIGINT)
    AND NOT list_contains(f, '')),
reasons AS (
  SELECT finess, cle_rsa, 'groupage' AS motif, eg AS detail FROM errors SEMI JOIN stays USING (finess, cle_rsa)
  UNION SELECT finess, cle_rsa, 'cmd90', ghm FROM stays WHERE rsacmd = '90'
  UNION SELECT finess, cle_rsa, 'periode', periode FROM stays WHERE periode NOT BETWEEN '202301' AND '202312'
  UNION SELECT finess, cle_rsa, 'sans_ano', '' FROM stays ANTI JOIN ano USING (finess, cle_rsa)
  UNION SELECT finess, cle_rsa, 'retour', code_retour FROM stays JOIN latest USING (finess, cle_rsa) WHERE code_retour <> '0')
SELECT finess, cle_rsa, motif, detail, nas, rum
FROM reasons LEFT JOIN (SELECT DISTINCT finess, cle_rsa, nas, rum FROM tra) USING (finess, cle_rsa)
