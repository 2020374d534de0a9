-- The case-mix table per facility.
SELECT finess, anseqta, ghm, CAST(count(*) AS BIGINT) AS n,
       avg(duree) FILTER (WHERE duree > 0) AS dms,
       CAST(count(*) FILTER (WHERE duree = 0) AS BIGINT) AS n0
FROM (SELECT DISTINCT * FROM rsa)
GROUP BY finess, anseqta, ghm
