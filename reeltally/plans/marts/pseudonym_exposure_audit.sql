WITH channels AS (
    SELECT original AS channel_id, pseudonym FROM {{pseudonym_dictionary}} WHERE dictionary = 'channel_id'
), openings AS (
    SELECT channel_id, count(*) OVER (PARTITION BY created_on) AS same_opening
    FROM channel_details SEMI JOIN channel_evolution USING (channel_id)
), held AS (
    SELECT *, count(*) OVER (PARTITION BY created_on, minutes) AS holders
    FROM (SELECT DISTINCT channel_id, created_on, minutes FROM {{directory_export}})
), sizes AS (
    SELECT channel_id, count(*) AS traces, count(*) FILTER (holders = 1) AS unique_traces FROM held GROUP BY ALL
), overlap AS (
    SELECT own.channel_id, other.channel_id AS other_id, count(*) AS shared
    FROM held own JOIN held other USING (created_on, minutes)
    GROUP BY ALL
), containing AS (
    SELECT channel_id, count(*) AS candidates
    FROM overlap JOIN sizes USING (channel_id) WHERE shared = traces GROUP BY ALL
)
SELECT pseudonym AS channel_id, same_opening, coalesce(traces, 0) AS traces,
       coalesce(unique_traces, 0) AS unique_traces, candidates,
       coalesce(same_opening = 1 OR candidates = 1, false) AS exposed
FROM channels LEFT JOIN openings USING (channel_id) LEFT JOIN sizes USING (channel_id)
LEFT JOIN containing USING (channel_id)
