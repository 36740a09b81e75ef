-- The four profile features of each business.
SELECT business_id, if(isnan(stars), 0, coalesce(stars, 0)) AS biz_stars,
       coalesce(review_count, 0)::DOUBLE AS biz_review_count, coalesce(is_open, 0) AS biz_is_open,
       if(categories != '', len(string_split(categories, ', ')), 0) AS biz_category_tokens
FROM $last_businesses
