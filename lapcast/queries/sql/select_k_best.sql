-- uses: candidate_scores
SELECT target_column, feature, f_score,
    row_number() OVER (PARTITION BY target_column ORDER BY printf('%.8e', f_score)::DOUBLE DESC, ordinal DESC)::INT
        AS score_rank
FROM candidate_scores
QUALIFY score_rank <= 10
