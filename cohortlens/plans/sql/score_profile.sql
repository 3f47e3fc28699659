-- uses: curated_scores
-- Count, mean (2 decimals), minimum and maximum of score values per type and source.
SELECT score_type, score_source, count(*) AS scores, round(avg(score_value), 2) AS mean_value,
       min(score_value) AS min_value, max(score_value) AS max_value
FROM curated_scores GROUP BY score_type, score_source
