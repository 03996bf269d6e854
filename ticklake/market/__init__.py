"""Market analytics on the fact table.

A quote is a fact row with a finite positive price and a valid source timestamp. Each coin's quotes are ordered
by that timestamp, with ``fact_id`` as the tiebreaker. A coin's close is its last quote of a UTC day.
"""
