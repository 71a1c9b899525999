SELECT sentiment_epoch, CAST(value AS DOUBLE) AS value, classification, date FROM fear_greed
WHERE value IS NOT NULL AND value BETWEEN 0 AND 100
  AND classification IN ('Extreme Fear', 'Fear', 'Neutral', 'Greed', 'Extreme Greed')
