WITH bubbles AS {{video_metrics_pivot}}, aliases AS {{pseudonym_dictionary}}
SELECT bubbles.* REPLACE (c.pseudonym AS channel_name, t.pseudonym AS title, d.pseudonym AS descr),
       count(DISTINCT bubbles.title) OVER () AS title_count
FROM bubbles
JOIN (FROM aliases WHERE dictionary = 'channel_name') c ON c.original = bubbles.channel_name
JOIN (FROM aliases WHERE dictionary = 'title') t ON t.original = bubbles.title
JOIN (FROM aliases WHERE dictionary = 'descr') d ON d.original = bubbles.descr
WHERE extraction_day = (SELECT max(extraction_day) FROM bubbles)
