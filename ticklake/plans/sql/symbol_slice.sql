SELECT * FROM silver WHERE symbol = upper('qvx')
