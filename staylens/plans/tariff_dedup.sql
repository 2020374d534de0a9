-- One tariff row per group and year, smallest seq.
WITH t AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ghs, anseqta ORDER BY seq) AS rn FROM tarifs_ghs)
  WHERE rn = 1
)
SELECT * FROM t
