SELECT * FROM clean_engagement
