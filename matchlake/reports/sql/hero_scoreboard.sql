SELECT hero_id, hero, count(*) AS picks, count(win) AS decided,
       count(*) FILTER (WHERE win) AS wins, avg(CAST(win AS INT)) AS win_rate,
       count(*) / sum(count(*)) OVER () AS pick_share,
       avg(gold_per_min) AS avg_gold_per_min, avg(xp_per_min) AS avg_xp_per_min
FROM unique_rows LEFT JOIN hero_labels USING (hero_id)
WHERE hero_id IS NOT NULL
GROUP BY hero_id, hero
