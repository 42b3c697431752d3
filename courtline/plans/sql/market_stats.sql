-- The stat on which each market is settled.
FROM (VALUES ('points', 'pts'), ('rebounds', 'reb'), ('assists', 'ast'),
             ('threes_made', 'fgthree_m')) AS markets (market, stat)
