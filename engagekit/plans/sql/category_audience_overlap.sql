, audience AS (
  SELECT DISTINCT p.category, e.user_id AS actor
  FROM clean_posts p JOIN clean_engagement e ON p.post_id = e.post_id
  WHERE e.engagement_score > 0 AND e.user_id IS NOT NULL
),
sizes AS (SELECT category, count(*) AS actors FROM audience GROUP BY category)
SELECT a.category AS category_a, b.category AS category_b, sa.actors AS actors_a, sb.actors AS actors_b,
       count(*) AS shared_actors, count(*) / (sa.actors + sb.actors - count(*))::DOUBLE AS overlap
FROM audience a
JOIN audience b ON a.actor = b.actor AND a.category < b.category
JOIN sizes sa ON sa.category = a.category
JOIN sizes sb ON sb.category = b.category
GROUP BY a.category, b.category, sa.actors, sb.actors
