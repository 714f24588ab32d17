-- uses: candidate_scores
SELECT feature, f_score, training_rows FROM candidate_scores WHERE target_column = 'race_laptime_s_mean'
