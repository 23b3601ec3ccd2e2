-- A night is cut at every start and end; a piece counts once if any interval contains it.
WITH spans AS (
    SELECT subject_id, date, stage, epoch(started_at)::BIGINT AS opens,
        epoch(ended_at)::BIGINT AS closes
    FROM trusted_health_records
    WHERE metric = 'SleepAnalysis' AND seconds > 0
), pieces AS (
    SELECT *, lead(cut) OVER (PARTITION BY subject_id, date ORDER BY cut) AS next_cut
    FROM (SELECT DISTINCT subject_id, date, unnest([opens, closes]) AS cut FROM spans)
), covered AS (
    SELECT subject_id, date, next_cut - cut AS seconds, bool_or(stage = 'InBed') AS in_bed,
        bool_or(starts_with(stage, 'Asleep')) AS asleep,
        cut IS DISTINCT FROM lag(next_cut) OVER (PARTITION BY subject_id, date ORDER BY cut) AS new
    FROM pieces JOIN spans USING (subject_id, date)
    WHERE opens <= cut AND next_cut <= closes
    GROUP BY subject_id, date, cut, next_cut
)
SELECT subject_id, date, sum(seconds)::BIGINT AS covered_seconds,
    (count(*) FILTER (new))::INT AS stretches,
    (sum(seconds) FILTER (in_bed))::BIGINT AS in_bed_seconds,
    (sum(seconds) FILTER (asleep))::BIGINT AS asleep_seconds
FROM covered
GROUP BY subject_id, date
