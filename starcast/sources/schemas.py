"""Schemas of the source tables."""

# Compliment count columns in a user profile.
COMPLIMENT_COLUMNS = (
    "compliment_hot",
    "compliment_more",
    "compliment_profile",
    "compliment_cute",
    "compliment_list",
    "compliment_note",
    "compliment_plain",
    "compliment_cool",
    "compliment_funny",
    "compliment_writer",
    "compliment_photos",
)

RATINGS_SCHEMA = {
    "line_no": "bigint",
    "user_id": "string",
    "business_id": "string",
    "stars": "double",
}

TABLE_SCHEMAS: dict[str, dict[str, str]] = {
    "ratings_train": RATINGS_SCHEMA,
    "ratings_test": RATINGS_SCHEMA,
    "users": {
        "line_no": "bigint",
        "user_id": "string",
        "average_stars": "double",
        "review_count": "bigint",
        "fans": "bigint",
        "useful": "bigint",
        "funny": "bigint",
        "cool": "bigint",
        "elite": "string",
        "friends": "string",
        "member_since": "string",
        **dict.fromkeys(COMPLIMENT_COLUMNS, "bigint"),
    },
    "businesses": {
        "line_no": "bigint",
        "business_id": "string",
        "name": "string",
        "stars": "double",
        "review_count": "bigint",
        "is_open": "bigint",
        "categories": "string",
        "latitude": "string",
        "longitude": "string",
        "city": "string",
        "state": "string",
        "postal_code": "string",
    },
    "checkins": {
        "line_no": "bigint",
        "business_id": "string",
        "time": "map<string,bigint>",
    },
    "reviews": {
        "review_id": "string",
        "user_id": "string",
        "business_id": "string",
        "stars": "double",
        "useful": "bigint",
        "funny": "bigint",
        "cool": "bigint",
        "text": "string",
        "posted_at": "timestamp_ntz",
    },
    "tips": {
        "user_id": "string",
        "business_id": "string",
        "likes": "bigint",
        "text": "string",
        "posted_at": "timestamp_ntz",
    },
    "photos": {
        "photo_id": "string",
        "business_id": "string",
        "label": "string",
        "caption": "string",
    },
    "rating_lines": {"line_no": "bigint", "file_name": "string", "line": "string"},
    "json_lines": {"line_no": "bigint", "kind": "string", "line": "string"},
}


def to_ddl(columns: dict[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
