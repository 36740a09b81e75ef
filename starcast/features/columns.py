"""Model feature names and the vocabularies they are derived from."""

VOTES = ("useful", "funny", "cool")

# Photo labels that each have a share feature.
PHOTO_LABELS = ("food", "interior", "exterior", "drink", "menu")

# Maps each flag column to its business category.
FLAGGED_CATEGORIES = {
    "is_restaurants": "Restaurants",
    "is_bars": "Bars",
    "is_fast_food": "Fast Food",
    "is_coffee_tea": "Coffee & Tea",
    "is_food": "Food",
    "is_nightlife": "Nightlife",
    "is_shopping": "Shopping",
}

# Maps each pass-through user feature to its source profile column.
USER_NUMERIC_FIELDS = {
    "user_avg_stars": "average_stars",
    "user_review_count": "review_count",
    "user_fans": "fans",
    "user_useful": "useful",
    "user_funny": "funny",
    "user_cool": "cool",
}

USER_PROFILE_FEATURES = (
    *USER_NUMERIC_FIELDS,
    "user_elite_count",
    "user_friend_count",
    "user_compliments",
    "user_membership_years",
)
USER_TIP_FEATURES = ("user_tip_length_avg", "user_tip_count")
REVIEW_VOTE_FEATURES = tuple(f"review_{vote}_avg" for vote in VOTES)
BUSINESS_PROFILE_FEATURES = (
    "biz_stars",
    "biz_review_count",
    "biz_is_open",
    "biz_category_tokens",
)
CHECKIN_FEATURES = ("checkin_total",)
BUSINESS_TIP_FEATURES = ("biz_tip_likes_avg", "biz_tip_length_avg", "biz_tip_count")
PHOTO_FEATURES = ("photo_count", *(f"photo_{label}_share" for label in PHOTO_LABELS))
CATEGORY_FEATURES = ("category_count", *FLAGGED_CATEGORIES)

USER_FEATURES = (*USER_PROFILE_FEATURES, *USER_TIP_FEATURES)
BUSINESS_FEATURES = (
    *REVIEW_VOTE_FEATURES,
    *BUSINESS_PROFILE_FEATURES,
    *CHECKIN_FEATURES,
    *BUSINESS_TIP_FEATURES,
    *PHOTO_FEATURES,
    *CATEGORY_FEATURES,
)
LOCATION_FEATURES = ("geo_cluster", "postal_density", "state_avg_stars")
INTERACTION_FEATURES = ("rating_interaction", "geo_interaction")

# All 42 features, in the order of the model's input vector.
MODEL_FEATURES = (
    *REVIEW_VOTE_FEATURES,
    *USER_PROFILE_FEATURES,
    *BUSINESS_PROFILE_FEATURES,
    *CHECKIN_FEATURES,
    *BUSINESS_TIP_FEATURES,
    *USER_TIP_FEATURES,
    *PHOTO_FEATURES,
    *CATEGORY_FEATURES,
    *LOCATION_FEATURES,
    *INTERACTION_FEATURES,
)

# Excludes the cluster ID, which is categorical and has no meaningful numeric statistics.
NUMERIC_FEATURES = tuple(name for name in MODEL_FEATURES if name != "geo_cluster")
