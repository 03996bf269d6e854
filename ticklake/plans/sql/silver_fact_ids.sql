SELECT * FROM keyed_silver
