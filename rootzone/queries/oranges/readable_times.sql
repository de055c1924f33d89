-- Every readable time text of any source, with the time that it stands for.
SELECT time_text, try_strptime(replace(trim(time_text, ' '), 'T', ' '), [
           '%Y-%m-%d', '%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%f',
           '%m/%d/%Y', '%m/%d/%Y %H:%M', '%m/%d/%Y %H:%M:%S', '%m/%d/%Y %H:%M:%S.%f'
       ]) AS read_at
FROM (
    SELECT datetime AS time_text FROM vol_water_content
    UNION SELECT datetime FROM halfhourly_meteo
    UNION SELECT date FROM daily_meteo
    UNION SELECT date FROM tree_swp
    UNION SELECT unnest(cells) FROM delivered_records
)
WHERE year(read_at) > 0 AND regexp_full_match(
    time_text, ' *(\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4})([ T]\d\d:\d\d(:\d\d(\.\d{1,6})?)?)? *'
)
