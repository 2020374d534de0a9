-- Activity summary: eleven counts over stays, copies counted once.
WITH s AS (SELECT DISTINCT * FROM rsa),
m AS (
  SELECT
    CAST(count(*) AS BIGINT) AS m1,
    CAST(count(*) FILTER (WHERE rsacmd = '90') AS BIGINT) AS m2,
    CAST(count(*) FILTER (WHERE typesej = 'B') AS BIGINT) AS m3,
    CAST(count(*) FILTER (WHERE noghs = '9999' AND rsacmd <> '90') AS BIGINT) AS m4,
    CAST(count(*) FILTER (WHERE rsacmd = '28') AS BIGINT) AS m5,
    CAST(coalesce(sum(nbseance) FILTER (WHERE rsacmd = '28'), 0) AS BIGINT) AS m6,
    CAST(count(*) FILTER (WHERE duree = 0 AND rsacmd <> '28' AND rsacmd <> '90') AS BIGINT) AS m7,
    CAST(count(*) FILTER (WHERE duree = 0 AND rsacmd <> '28' AND rsacmd <> '90'
                          AND rsacompx IN ('J', 'T')) AS BIGINT) AS m8,
    CAST(count(*) FILTER (WHERE duree > 0 AND rsacmd <> '90') AS BIGINT) AS m9,
    CAST(coalesce(sum(duree) FILTER (WHERE rsacmd <> '90'), 0) AS BIGINT) AS m10,
    CAST(count(*) FILTER (WHERE uhcd = 1) AS BIGINT) AS m11
  FROM s
)
SELECT 1 AS num, 'Nb de RSA transmis' AS rubrique, m1 AS valeur FROM m
UNION ALL SELECT 2, 'Nb de RSA en CMD 90 (*)', m2 FROM m
UNION ALL SELECT 3, 'Nb de RSA prestation inter-établissement', m3 FROM m
UNION ALL SELECT 4, 'Nb de RSA en GHS 9999', m4 FROM m
UNION ALL SELECT 5, 'Nb de RSA séances', m5 FROM m
UNION ALL SELECT 6, 'Nb de séances', m6 FROM m
UNION ALL SELECT 7, 'Nb de RSA DS=0', m7 FROM m
UNION ALL SELECT 8, ' dont Nb de J ou T0', m8 FROM m
UNION ALL SELECT 9, 'Nb de RSA hors séjour sans nuitée', m9 FROM m
UNION ALL SELECT 10, 'Nb de journées hors séjour sans nuitée', m10 FROM m
UNION ALL SELECT 11, 'Nb de RSA en UHCD réaffecté', m11 FROM m
