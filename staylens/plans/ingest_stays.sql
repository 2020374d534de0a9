-- One row per stay whose rows are all copies, with a six-character case group.
WITH keyed AS (
  SELECT * FROM rsa
  WHERE finess IS NOT NULL AND trim(finess) <> '' AND cle_rsa IS NOT NULL AND trim(cle_rsa) <> ''
),
d AS (SELECT DISTINCT * FROM keyed),
k AS (SELECT finess, cle_rsa FROM d GROUP BY finess, cle_rsa HAVING count(*) = 1)
SELECT d.* FROM d JOIN k USING (finess, cle_rsa)
WHERE d.ghm IS NOT NULL AND length(d.ghm) = 6
