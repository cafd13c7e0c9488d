SELECT lag_band, count(*) AS events, max(lag_us) / 3600000000.0 AS max_lag_hours
FROM (SELECT lag_us, CASE WHEN lag_us < 0 THEN 'negative' WHEN lag_us < 3600000000 THEN 'under_1h'
                          WHEN lag_us < 86400000000 THEN '1h_to_1d'
                          WHEN lag_us < 864000000000 THEN '1d_to_10d' ELSE 'over_10d' END AS lag_band
      FROM (SELECT epoch_us(exported_at) - epoch_us(CASE
              WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
                THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S')
              WHEN regexp_full_match(timestamp, '[0-9]{2}/[0-9]{2}/[0-9]{4} ([01][0-9]|2[0-3]):[0-5][0-9]')
                THEN try_strptime(timestamp, '%d/%m/%Y %H:%M') END) AS lag_us
            FROM clean_engagement_export)
      WHERE lag_us IS NOT NULL)
GROUP BY lag_band
