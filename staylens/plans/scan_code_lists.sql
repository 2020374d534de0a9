-- Code lists with trimmed codes, one row per list, year, code and title, smallest phase.
SELECT liste, anseqta, trim(code) AS code, titre, min(phase) AS phase
FROM ipa_lists
WHERE trim(code) <> ''
GROUP BY liste, anseqta, trim(code), titre
