-- How far each facility enters codes with assistance or by hand.
-- uses: entry_mix
SELECT * EXCLUDE by_coder RENAME (party AS facility) FROM entry_mix WHERE NOT by_coder
