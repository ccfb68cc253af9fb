-- uses: waterfall_per_rep
SELECT * FROM waterfall_per_rep
