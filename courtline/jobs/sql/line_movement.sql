-- uses: typed_quotes
SELECT market, player_key, quote_day, len(lines) AS quotes, lines[1] AS opening_line,
       lines[-1] AS closing_line, list_min(lines) AS low_line, list_max(lines) AS high_line,
       len([1 FOR step IN list_zip(lines, lines[2:]) IF step[1] != step[2]]) AS moves
FROM (
  SELECT market, player_key, game_date AS quote_day, list(line ORDER BY quote_ts, player) AS lines
  FROM typed_quotes WHERE player_key IS NOT NULL AND line IS NOT NULL GROUP BY ALL
)
