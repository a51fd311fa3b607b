-- Lower-case comma tokens of every song line, empty tokens dropped.
SELECT line_id, list_filter(string_split(lower(line), ','), lambda t: t <> '') AS tokens
FROM song_lines
