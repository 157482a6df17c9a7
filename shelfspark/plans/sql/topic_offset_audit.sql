WITH delivered AS (
    SELECT topic, msg_partition, msg_offset, published_at, count(*) AS copies FROM topic_messages GROUP BY ALL
),
compared AS (
    SELECT *, lag(msg_offset) OVER by_offset AS offset_before, max(published_at) OVER by_offset AS latest_so_far
    FROM delivered
    WINDOW by_offset AS (PARTITION BY topic, msg_partition ORDER BY msg_offset)
)
SELECT
    topic,
    msg_partition,
    count(*) AS messages,
    (sum(copies) - count(*))::BIGINT AS redelivered,
    min(msg_offset) AS first_offset,
    max(msg_offset) AS last_offset,
    max(msg_offset) - min(msg_offset) + 1 - count(*) AS missing,
    count(*) FILTER (msg_offset > offset_before + 1) AS gaps,
    count(*) FILTER (published_at < latest_so_far) AS late
FROM compared
GROUP BY topic, msg_partition
