-- Paid bracket tournaments closing today with a large purse.
SELECT tournament_id, ttemplate_id, name, reg_open, reg_close, fee, purse, type FROM tournaments
WHERE CAST(reg_close AS DATE) = DATE '2026-06-30' AND type = 3 AND fee > 0 AND purse >= 2100
