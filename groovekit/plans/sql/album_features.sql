-- Rating class, decade and genre flags of each clean album joined to its chart row; the flags follow the
-- sorted distinct genres of all joined rows.
WITH j AS ({album_chart_rows}),
v AS ({genre_vocabulary})
SELECT album_id,
       CASE WHEN rating IS NULL OR rating < 0 OR rating > 5 THEN NULL
            WHEN rating < CAST(2.77 AS DOUBLE) THEN 0 WHEN rating < CAST(3.17 AS DOUBLE) THEN 1
            WHEN rating < CAST(3.35 AS DOUBLE) THEN 2 WHEN rating < CAST(3.52 AS DOUBLE) THEN 3
            WHEN rating < CAST(3.73 AS DOUBLE) THEN 4 ELSE 5 END AS rating,
       floor((year(date) - 1959) / 10) / 6 AS decade,
       list_transform(vocab, lambda g: CASE WHEN list_contains(genres, g) THEN 1 ELSE 0 END) AS genre_flags
FROM j, v
