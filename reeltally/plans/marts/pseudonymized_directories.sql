WITH aliases AS {{pseudonym_dictionary}}
SELECT (SELECT pseudonym FROM aliases WHERE dictionary = 'channel_id' AND original = d.channel_id) AS channel_id,
       (SELECT pseudonym FROM aliases WHERE dictionary = 'video_id' AND original = d.video_id) AS video_id,
       (SELECT pseudonym FROM aliases WHERE dictionary = 'channel_name' AND original = d.channel_name) AS channel_name,
       created_on,
       (SELECT pseudonym FROM aliases WHERE dictionary = 'title' AND original = d.title) AS title,
       minutes,
       (SELECT pseudonym FROM aliases WHERE dictionary = 'descr' AND original = d.descr) AS descr
FROM {{directory_export}} d
