-- Each business's twenty most similarly rated businesses.
SELECT business_id,
       row_number() OVER (PARTITION BY business_id ORDER BY similarity DESC, shared_users DESC, neighbour_id)::INT
           AS neighbour_rank,
       neighbour_id, shared_users, similarity
FROM $positive_similarities QUALIFY neighbour_rank <= 20
