-- Per account activity, balance, fees and deposits since first deposit, first game.
SELECT p.user_id, (SELECT min(activity_date) FROM logins l WHERE l.user_id = p.user_id) first_activity,
  (SELECT max(activity_date) FROM logins l WHERE l.user_id = p.user_id) last_activity, p.balance,
  coalesce((SELECT sum(-amount) FROM ledger x WHERE x.user_id = p.user_id AND x.trans_type='SIGNUP' AND x.amount <> 0 AND x.trans_date >= p.real_money_date), 0) fees_since_ftd,
  coalesce((SELECT sum(amount) FROM ledger x WHERE x.user_id = p.user_id AND lower(x.trans_type) LIKE '%eposit%' AND x.trans_date >= p.real_money_date), 0) deposits_since_ftd,
  (SELECT arg_min_null(gametype_id, (start_time, game_id)) FROM game_plays g WHERE g.user_id = p.user_id) first_gametype
FROM players p
