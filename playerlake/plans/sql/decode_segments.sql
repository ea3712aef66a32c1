-- Audience mask as a 32-position flag string and a segment count.
SELECT user_id, lpad(bin(universe & 4294967295), 32, '0') AS bits, bit_count(universe & 4294967295) AS segments FROM players
