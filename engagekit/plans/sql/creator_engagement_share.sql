SELECT user_id, total_score,
       CAST(row_number() OVER (ORDER BY total_score DESC, user_id) AS BIGINT) AS position,
       CAST(total_score AS DOUBLE) / sum(total_score) OVER () AS share,
       CAST(sum(total_score) OVER (ORDER BY total_score DESC, user_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
         / sum(total_score) OVER () AS cumulative_share
FROM (SELECT user_id, CAST(sum(engagement_score) AS BIGINT) AS total_score
      FROM activity GROUP BY user_id)
