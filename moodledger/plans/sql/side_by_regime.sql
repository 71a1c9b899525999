-- with: enriched
SELECT c.classification, s.side, COALESCE(n.fills, 0) AS fills
FROM (SELECT DISTINCT classification FROM kept) c
CROSS JOIN (SELECT DISTINCT side FROM kept) s
LEFT JOIN (SELECT classification, side, count(*) AS fills FROM kept GROUP BY classification, side) n
  ON n.classification = c.classification AND n.side = s.side
