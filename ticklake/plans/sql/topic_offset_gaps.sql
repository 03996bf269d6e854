SELECT msg_partition, lag(msg_offset) OVER log + 1 AS first_missing, msg_offset - 1 AS last_missing,
       msg_offset - lag(msg_offset) OVER log - 1 AS missing, lag(broker_ts) OVER log AS before_ts, broker_ts AS after_ts
FROM messages WINDOW log AS (PARTITION BY msg_partition ORDER BY msg_offset) QUALIFY missing > 0
