-- uses: settle_season
FROM settle_season
