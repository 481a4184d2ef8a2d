-- How far each coder enters codes with assistance or by hand.
-- uses: entry_mix
SELECT * EXCLUDE by_coder RENAME (party AS coder_id) FROM entry_mix WHERE by_coder
