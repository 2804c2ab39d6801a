-- The nearest landmark of each kind, found by measuring to every one.
SELECT pad_id, kind, pad_name, landmark_id,
       2 * 6373 * asin(sqrt(least(1,
           sin(radians(l.latitude - p.latitude) / 2) ** 2
           + cos(radians(p.latitude)) * cos(radians(l.latitude))
             * sin(radians(l.longitude - p.longitude) / 2) ** 2))) AS distance_km
FROM launchpads p, landmarks l
WHERE abs(p.latitude) <= 90 AND abs(p.longitude) <= 180
  AND abs(l.latitude) <= 90 AND abs(l.longitude) <= 180 AND kind IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY pad_id, kind ORDER BY distance_km, landmark_id) = 1
