-- uses: lines
SELECT * FROM lines WHERE is_data AND name = 'pr.data.1.AllData'
