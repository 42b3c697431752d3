-- The latest load of each player and game, with NaN and infinity as null.
SELECT DISTINCT ON (game_id, player_id) * REPLACE (
         if(isfinite(fg_pct), fg_pct, NULL) AS fg_pct,
         if(isfinite(fgthree__pct), fgthree__pct, NULL) AS fgthree__pct,
         if(isfinite(ft_pct), ft_pct, NULL) AS ft_pct,
         if(isfinite(plus_minus), plus_minus, NULL) AS plus_minus
       )
FROM player_games
ORDER BY loaded_at DESC
