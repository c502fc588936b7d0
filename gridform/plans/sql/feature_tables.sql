-- Feature CTEs shared by the reference queries (appended to stat_lines.sql).
, allowed AS (
  SELECT league_id, season, position, opponent_team AS def_team, week,
         coalesce(sum(fp), 0.0) AS def_fp_allowed
  FROM slice_lines WHERE opponent_team IS NOT NULL GROUP BY ALL
), defense AS (
  SELECT *,
    lag(def_fp_allowed) OVER w AS def_fp_prev1,
    CASE WHEN count(def_fp_allowed) OVER w3 = 3 THEN avg(def_fp_allowed) OVER w3 END AS def_fp_roll3,
    CASE WHEN count(def_fp_allowed) OVER w5 = 5 THEN avg(def_fp_allowed) OVER w5 END AS def_fp_roll5
  FROM allowed
  WINDOW w AS (PARTITION BY league_id, season, position, def_team ORDER BY week),
         w3 AS (PARTITION BY league_id, season, position, def_team ORDER BY week
                ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
         w5 AS (PARTITION BY league_id, season, position, def_team ORDER BY week
                ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
), defense_coded AS (
  SELECT *,
    lag(def_fp_allowed) OVER w AS def_fp_prev1,
    CASE WHEN count(def_fp_allowed) OVER w3 = 3 THEN avg(def_fp_allowed) OVER w3 END AS def_fp_roll3,
    CASE WHEN count(def_fp_allowed) OVER w5 = 5 THEN avg(def_fp_allowed) OVER w5 END AS def_fp_roll5
  FROM allowed
  WINDOW w AS (PARTITION BY league_id, season, position ORDER BY def_team, week),
         w3 AS (PARTITION BY league_id, season, position ORDER BY def_team, week
                ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
         w5 AS (PARTITION BY league_id, season, position ORDER BY def_team, week
                ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
), history AS (
  SELECT * FROM (
    SELECT league_id, season, position, player_id, week,
      lag(week) OVER w AS prev_week,
      lag(player_name) OVER w AS player_name,
      lag(recent_team) OVER w AS team,
      lag(fp) OVER w AS fp_prev1,
      avg(fp) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS fp_roll3,
      avg(fp) OVER (w ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS fp_roll5,
      avg(fp) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS fp_season_avg,
      fp AS target_fp, opponent_team AS def_team
    FROM slice_lines
    WINDOW w AS (PARTITION BY league_id, season, position, player_id ORDER BY week))
  WHERE prev_week IS NOT NULL
), cutoffs AS (
  SELECT league_id, season, position, max(week) AS cutoff FROM slice_lines GROUP BY ALL
), snapshot AS (
  SELECT s.league_id, s.season, s.position, s.player_id,
    arg_max_null(s.player_name, s.week) AS player_name,
    arg_max_null(s.recent_team, s.week) AS team,
    max(c.cutoff) + 1 AS week,
    arg_max_null(s.fp, s.week) AS fp_prev1,
    avg(s.fp) FILTER (WHERE s.r <= 3) AS fp_roll3,
    avg(s.fp) FILTER (WHERE s.r <= 5) AS fp_roll5,
    avg(s.fp) AS fp_season_avg
  FROM (SELECT *, row_number() OVER (PARTITION BY league_id, season, position, player_id
                                     ORDER BY week DESC) AS r FROM slice_lines) s
  JOIN cutoffs c USING (league_id, season, position)
  WHERE s.week <= c.cutoff
  GROUP BY ALL
), latest_defense AS (
  SELECT a.league_id, a.season, a.position, a.def_team, max(c.cutoff) + 1 AS week,
    arg_max(a.def_fp_allowed, a.week) AS def_fp_allowed,
    arg_max(a.def_fp_allowed, a.week) AS def_fp_prev1,
    CASE WHEN count(*) FILTER (WHERE a.r <= 3) = 3 THEN avg(a.def_fp_allowed) FILTER (WHERE a.r <= 3) END AS def_fp_roll3,
    CASE WHEN count(*) FILTER (WHERE a.r <= 5) = 5 THEN avg(a.def_fp_allowed) FILTER (WHERE a.r <= 5) END AS def_fp_roll5
  FROM (SELECT *, row_number() OVER (PARTITION BY league_id, season, position, def_team
                                     ORDER BY week DESC) AS r FROM allowed) a
  JOIN cutoffs c USING (league_id, season, position)
  WHERE a.week <= c.cutoff
  GROUP BY ALL
), latest_defense_coded AS (
  SELECT d.league_id, d.season, d.position, d.def_team, c.cutoff + 1 AS week,
         d.def_fp_allowed, d.def_fp_prev1, d.def_fp_roll3, d.def_fp_roll5
  FROM defense_coded d JOIN cutoffs c USING (league_id, season, position)
  WHERE d.week = (SELECT max(x.week) FROM defense_coded x
                  WHERE x.league_id = d.league_id AND x.season = d.season
                    AND x.position = d.position AND x.def_team = d.def_team AND x.week <= c.cutoff)
), opponents AS (
  SELECT league_id, season, week, game_id, home_team AS team, away_team AS def_team
  FROM (SELECT DISTINCT * FROM game_schedule)
  UNION ALL
  SELECT league_id, season, week, game_id, away_team, home_team
  FROM (SELECT DISTINCT * FROM game_schedule)
), next_games AS (
  SELECT c.league_id, c.season, c.position, o.week, o.game_id, o.team, o.def_team
  FROM opponents o JOIN cutoffs c
    ON o.league_id = c.league_id AND o.season = c.season AND o.week = c.cutoff + 1
), next_opponents AS (
  SELECT s.league_id, s.season, s.position, s.player_id, s.player_name, s.team, s.week,
         s.fp_prev1, s.fp_roll3, s.fp_roll5, s.fp_season_avg, g.def_team
  FROM snapshot s JOIN next_games g
    ON s.league_id = g.league_id AND s.season = g.season AND s.position = g.position
   AND s.week = g.week AND s.team = g.team
)
