SELECT a.category_name AS category_a, b.category_name AS category_b, count(*) AS squares,
       if(min(a.score) < max(a.score) AND min(b.score) < max(b.score),
          corr(a.score, b.score), NULL) AS correlation,
       count(*) FILTER (round(a.score, 6) * round(b.score, 6) < 0) AS conflicts
FROM filled_scores a
JOIN filled_scores b ON a.square_id = b.square_id AND a.category_name < b.category_name
GROUP BY ALL
