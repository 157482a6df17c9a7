WITH marked AS (
    SELECT
        *,
        published_at > lag(published_at) OVER (PARTITION BY topic ORDER BY published_at) + INTERVAL 15 SECOND AS starts
    FROM (SELECT DISTINCT topic, msg_partition, msg_offset, published_at FROM topic_messages)
)
SELECT
    topic,
    min(published_at) AS started_at,
    max(published_at) AS ended_at,
    count(*) AS messages,
    count(DISTINCT msg_partition) AS partition_count
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY topic ORDER BY published_at) AS burst FROM marked)
GROUP BY topic, burst
