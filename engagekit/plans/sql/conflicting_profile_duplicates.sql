SELECT user_id, raw_rows, versions,
       list_filter([
         CASE WHEN count_username > 1 OR (nn_username > 0 AND nn_username < raw_rows) THEN 'username' END,
         CASE WHEN count_country > 1 OR (nn_country > 0 AND nn_country < raw_rows) THEN 'country' END,
         CASE WHEN count_account_type > 1 OR (nn_account_type > 0 AND nn_account_type < raw_rows) THEN 'account_type' END,
         CASE WHEN count_followers_count > 1 OR (nn_followers_count > 0 AND nn_followers_count < raw_rows) THEN 'followers_count' END,
         CASE WHEN count_join_date > 1 OR (nn_join_date > 0 AND nn_join_date < raw_rows) THEN 'join_date' END
       ], lambda x: x IS NOT NULL) AS differing_columns
FROM (
  SELECT user_id, count(*) AS raw_rows,
         count(DISTINCT (username, country, account_type, followers_count, join_date)) AS versions,
         count(DISTINCT username) AS count_username, count(username) AS nn_username,
         count(DISTINCT country) AS count_country, count(country) AS nn_country,
         count(DISTINCT account_type) AS count_account_type, count(account_type) AS nn_account_type,
         count(DISTINCT followers_count) AS count_followers_count, count(followers_count) AS nn_followers_count,
         count(DISTINCT join_date) AS count_join_date, count(join_date) AS nn_join_date
  FROM users GROUP BY user_id)
WHERE versions >= 2
