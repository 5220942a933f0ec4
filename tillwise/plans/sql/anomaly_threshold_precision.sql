WITH judged AS (FROM ({{shared/scored}}) JOIN ({{shared/verdicts}}) USING (id))
SELECT *, caught / nullif(flagged, 0) AS "precision", caught / nullif(faulty, 0) AS recall
FROM (
    SELECT threshold,
           (SELECT count(*) FROM judged WHERE abs(score) > threshold) AS flagged,
           (SELECT count(*) FROM judged WHERE verdict = 1) AS faulty,
           (SELECT count(*) FROM judged WHERE verdict = 1 AND abs(score) > threshold) AS caught
    FROM ({{shared/thresholds}})
)
