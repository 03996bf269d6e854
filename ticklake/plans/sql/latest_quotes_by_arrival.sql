SELECT * FROM newest_bronze_quotes
