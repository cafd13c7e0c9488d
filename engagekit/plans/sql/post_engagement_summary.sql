SELECT * FROM post_summary
