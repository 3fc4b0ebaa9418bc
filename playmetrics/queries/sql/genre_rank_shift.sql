SELECT main_genre, streams, avg_completion_pct,
       rank() OVER (ORDER BY streams DESC) AS volume_rank,
       rank() OVER (ORDER BY avg_completion_pct DESC NULLS LAST) AS completion_rank,
       volume_rank - completion_rank AS rank_shift
FROM ${genre_quality}
