-- Neurosurgery codes of the 2022 and 2023 annexes.
WITH nch_a AS (
  SELECT DISTINCT trim(code) AS code, anseqta FROM ipa_lists
  WHERE liste = 'annexes_ipa' AND anseqta IN ('2022', '2023') AND regexp_matches(titre, 'chirurgie')
)
SELECT code, anseqta FROM nch_a
