, shares AS (
  SELECT league_id, season, position, player_id, week, player_name, team,
         targets / nullif(sum(targets) OVER t, 0) AS target_share,
         receptions / nullif(sum(receptions) OVER t, 0) AS reception_share,
         rushing_attempts / nullif(sum(rushing_attempts) OVER t, 0) AS rush_share
  FROM slice_lines WINDOW t AS (PARTITION BY league_id, season, position, week, team)
)
SELECT *, target_share - lag(target_share) OVER p AS target_share_change,
       reception_share - lag(reception_share) OVER p AS reception_share_change,
       rush_share - lag(rush_share) OVER p AS rush_share_change
FROM shares WINDOW p AS (PARTITION BY league_id, season, position, player_id ORDER BY week)
