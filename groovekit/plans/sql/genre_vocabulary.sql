-- One row: the sorted distinct genres of all clean albums' chart rows.
SELECT coalesce(list_sort(list_distinct(flatten(list(genres)))), []) AS vocab FROM ({album_chart_rows})
