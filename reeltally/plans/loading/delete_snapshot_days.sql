SELECT * FROM video_variables WHERE extraction_day NOT BETWEEN DATE '2022-12-30' AND DATE '2023-01-03'
