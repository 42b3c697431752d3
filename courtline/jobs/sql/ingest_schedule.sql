WITH codes AS (
  FROM name_aliases WHERE kind = 'team'
), newest AS (
  SELECT DISTINCT ON (team, season_start_year) coalesce(canonical_name, payload_id) AS team,
         season_start_year, fetched_at,
         regexp_extract(body, '(?s)<tbody class="Table__TBODY">(.*?)</tbody>', 1) AS listing
  FROM schedule_pages LEFT JOIN codes ON payload_id = alias_name
  WHERE body LIKE '%<tbody class="Table__TBODY">%</tbody>%'
  ORDER BY fetched_at DESC, payload_id DESC
), table_rows AS (
  SELECT team, season_start_year, fetched_at,
         string_split(unnest(string_split(listing, '</tr>')[3:]), '</td>') AS cells
  FROM newest
), texts AS (
  SELECT team, season_start_year, fetched_at, string_split(cells[2], '</span>') AS spans,
         trim(regexp_replace(cells[1], '<[^>]*>', '', 'g'), E' \t\r\n')[6:] AS month_day,
         regexp_replace(trim(regexp_replace(spans[3], '<[^>]*>', '', 'g'), E' \t\r\n'),
                        '^(@|vs) ', '') AS code,
         contains(regexp_replace(spans[1], '<[^>]*>', '', 'g'), '@')::INT AS away,
         season_start_year + if(month_day[:3] IN ('Oct', 'Nov', 'Dec'), 0, 1) AS game_year,
         try_strptime(game_year || ' ' || month_day, '%Y %b %d')::DATE AS game_date
  FROM table_rows
)
SELECT DISTINCT team, game_date, coalesce(canonical_name, code) AS opponent, 1 - away AS home, away,
       (game_date <= fetched_at::DATE)::INT AS game_played, fetched_at AS scrape_date
FROM texts LEFT JOIN codes ON code = alias_name
WHERE game_date IS NOT NULL AND contains(spans[3], '</a>')
