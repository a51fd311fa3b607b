-- Year and label of every valid song line.
SELECT line_id, source, label + 1922 AS year, label FROM ({{song_features}}
)
