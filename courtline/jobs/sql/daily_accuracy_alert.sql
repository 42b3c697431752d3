-- uses: settle_season
SELECT market, game_date, count(*) AS bets, count(*) FILTER (result = recommendation) AS wins,
       wins / bets AS accuracy, accuracy < 0.524 AS alert
FROM settle_season GROUP BY market, game_date
