-- Every identifiable line of every team log.
-- uses: result_rows
FROM (
  SELECT cell['GAME_ID'] AS game_id, try_cast(cell['TEAM_ID'] AS BIGINT) AS team_id,
         cell['TEAM_ABBREVIATION'] AS team, cell['TEAM_NAME'] AS team_name,
         try_strptime(cell['GAME_DATE'], '%Y-%m-%d')::DATE AS game_date,
         cell['MATCHUP'] AS matchup, cell['WL'] AS wl, try_cast(cell['MIN'] AS BIGINT) AS mins,
         try_cast(cell['FGM'] AS BIGINT) AS fgm, try_cast(cell['FGA'] AS BIGINT) AS fga,
         try_cast(cell['FG_PCT'] AS DOUBLE) AS fg_pct,
         try_cast(cell['FG3M'] AS BIGINT) AS fgthree_m,
         try_cast(cell['FG3A'] AS BIGINT) AS fgthree_a,
         try_cast(cell['FG3_PCT'] AS DOUBLE) AS fgthree__pct,
         try_cast(cell['FTM'] AS BIGINT) AS ftm, try_cast(cell['FTA'] AS BIGINT) AS fta,
         try_cast(cell['FT_PCT'] AS DOUBLE) AS ft_pct, try_cast(cell['OREB'] AS BIGINT) AS oreb,
         try_cast(cell['DREB'] AS BIGINT) AS dreb, try_cast(cell['REB'] AS BIGINT) AS reb,
         try_cast(cell['AST'] AS BIGINT) AS ast, try_cast(cell['STL'] AS BIGINT) AS stl,
         try_cast(cell['BLK'] AS BIGINT) AS blk, try_cast(cell['TOV'] AS BIGINT) AS tov,
         try_cast(cell['PF'] AS BIGINT) AS pf, try_cast(cell['PTS'] AS BIGINT) AS pts,
         try_cast(cell['PLUS_MINUS'] AS DOUBLE) AS plus_minus,
         fetched_at, payload_id, asked_for, listed_at
  FROM result_rows WHERE feed = 'team_log'
)
WHERE game_id IS NOT NULL AND team_id IS NOT NULL AND team IS NOT NULL AND game_date IS NOT NULL
