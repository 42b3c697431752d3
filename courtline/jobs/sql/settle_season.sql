-- uses: standing_bets, day_results
SELECT market, player_key, game_date, line, actual, if(line > actual, 'Under', 'Over') AS result,
       recommendation, proba
FROM standing_bets JOIN day_results USING (market, player_key, game_date)
