SELECT * FROM bronze_facts
