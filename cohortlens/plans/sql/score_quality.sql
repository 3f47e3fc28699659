-- uses: curated_scores
-- Scores per type and quality flag.
SELECT score_type, score_quality_flag, count(*) AS scores FROM curated_scores GROUP BY score_type, score_quality_flag
