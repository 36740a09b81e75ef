"""Generate small source tables covering the edge cases their schemas allow.

All rows, including the deliberately corrupted lines, are synthetic test data.
"""

import datetime
import json
import math
import random

from starcast.sources.schemas import COMPLIMENT_COLUMNS
from tests.helpers import write_records

USERS = [
    "hub",
    "",
    " u1",
    "U1",
    'say "hi"',
    "#tag",
    "None",
    "\U0001f600",
    "\uff5e",
    "back\\slash",
]
USERS += [f"u{i}" for i in range(50)]
BUSINESSES = ["star", "", "b1 ", "B1", '"quoted"', "\U0001f35c", "\uff5e"] + [
    f"b{i}" for i in range(45)
]

# User sets that are identical, overlap by exactly half or just under half, or fall below the minimum size.
OVERLAPPING_AUDIENCES = {
    "twin": USERS[:6],
    "other twin": USERS[:6],
    "double": USERS[:12],
    "shifted": USERS[2:8],
    "too large": USERS[:13],
    "too small": USERS[:4],
}

CATEGORY_LISTS = [
    None,
    "",
    " ",
    ",",
    "Restaurants, Fast Food",
    "Bars,Nightlife, Bars",
    " Shopping , food,",
    "Coffee & Tea,\u00a0Food\u3000,\tBars\n",
    "Fast  Food, Caf\u00e9, Cafe\u0301, , ",
    "Restaurants\u200b, Food",
]
EDGE_CASE_COORDINATES = [
    (None, "5"),
    ("", ""),
    ("0", "-0.0"),
    ("0", "12.5"),
    ("NaN", "1"),
    ("1", "Infinity"),
    ("1e999", "1"),
    ("36,1", "-115"),
    ("36d", "-115"),
    (" 36.1 ", "-1.151e+2"),
    ("-115.1", "36.1"),
    ("10", "179.999"),
    ("10", "-179.999"),
    ("90", "10"),
    ("89.999", "-170"),
    (".5", "5."),
]
SIGN_UP_DATES = [None, "", "2014-03-09", "2015-1-5", "2016-02-30", "2024-02-29"]
SIGN_UP_DATES += [" 2014-03-09", "2014-03-09\n", "2014-03"]
STAR_TEXTS = [
    "4",
    "3.0",
    " 2.5 ",
    "+3e0",
    "10",
    "-1",
    "five",
    "NaN",
    "",
    '"4"',
    "4d",
    "1e999",
    "4,5",
]
TIME_TEXTS = [
    "2019-12-16 22:26:04",
    "2019-03-10 02:30:00",
    "2019-02-30 10:00:00",
    "2019-12-16T22:26:04",
    "last week",
]


def write_edge_case_tables(output_dir, seed=7):
    """Write all ten source tables to ``output_dir``."""
    generator = _RecordGenerator(random.Random(seed))
    reviews = [generator.review(f"r{i}") for i in range(500)]
    photos = [generator.photo(f"p{i}") for i in range(120)]
    tips = [generator.tip() for _ in range(150)]
    users = [generator.user() for _ in range(90)]
    checkins = [generator.checkin() for _ in range(60)]
    checkins += [
        {**row, "time": dict(reversed(row["time"].items()))} for row in checkins
    ]
    ratings = [generator.rating() for _ in range(1601)]
    for business_id, user_ids in OVERLAPPING_AUDIENCES.items():
        ratings += [
            {**generator.rating(), "user_id": user_id, "business_id": business_id}
            for user_id in user_ids
        ]
    tables = {
        "ratings_train": generator.numbered(ratings),
        "ratings_test": generator.numbered(generator.rating() for _ in range(300)),
        "users": generator.numbered(users + users[:10]),
        "businesses": generator.numbered(generator.business() for _ in range(120)),
        "checkins": generator.numbered(checkins),
        "reviews": reviews + reviews[:40] + reviews[:1] * 200,
        "tips": tips + tips[:20],
        "photos": photos + photos[:15],
        "rating_lines": generator.numbered(generator.rating_line() for _ in range(400)),
        "json_lines": generator.numbered(generator.json_line() for _ in range(600)),
    }
    for table_name, records in tables.items():
        generator.dice.shuffle(records)
        write_records(f"{output_dir}/{table_name}.parquet", table_name, records)


class _RecordGenerator:
    def __init__(self, rng):
        self.dice = rng

    def pick(self, *choices):
        return self.dice.choice(choices)

    def numbered(self, records):
        """Add ``line_no`` values that are non-contiguous, start negative and grow beyond 32 bits."""
        return [{**record, "line_no": i**4 - 50} for i, record in enumerate(records)]

    def an_id(self, ids):
        """Sample an ID with skew: the first ID a third of the time, and occasionally one that is not in ``ids``."""
        draw = self.dice.random()
        return (
            ids[0]
            if draw < 1 / 3
            else self.pick(*ids) if draw < 0.96 else f"new{self.dice.randrange(40)}"
        )

    def pair(self):
        return {"user_id": self.an_id(USERS), "business_id": self.an_id(BUSINESSES)}

    def count(self):
        return self.pick(None, -1, 0, 0, 1, 2, 7, 300)

    def text(self):
        return self.pick(
            None,
            "",
            "  fine  ",
            'two\nlines "quoted"',
            "\U0001f9d1\u200d\U0001f373 cafe\u0301",
        )

    def time(self):
        day = datetime.datetime(2017, 1, 1) + datetime.timedelta(
            days=15 * self.dice.randrange(60)
        )
        return self.pick(None, day, day, day, day - datetime.timedelta(microseconds=1))

    def rating(self):
        return {
            **self.pair(),
            "stars": self.pick(1.0, 2.0, 3.0, 3.5, 4.0, 4.1, 5.0, 5.0),
        }

    def user(self):
        friends = self.pick(",", " ,\u00a0").join(
            self.dice.choices(USERS, k=self.pick(1, 5, 80))
        )
        return {
            "user_id": self.an_id(USERS),
            "average_stars": self.pick(None, math.nan, 1.0, 3.67, 4.2, 5.0),
            **{
                column: self.count()
                for column in (
                    "review_count",
                    "useful",
                    "funny",
                    "cool",
                    *COMPLIMENT_COLUMNS,
                )
            },
            "elite": self.pick(None, "", " ", "None", "2015, 2016,"),
            "friends": self.pick(None, "", "None", friends, friends, friends + ","),
            "member_since": self.pick(*SIGN_UP_DATES),
        }

    def business(self):
        nearby_coords = (
            f"{36.1 + self.dice.random() / 40:.6f}",
            f"{-115.1 + self.dice.random() / 40:.6f}",
        )
        latitude, longitude = self.pick(
            nearby_coords,
            nearby_coords,
            ("36.1", "-115.1"),
            self.pick(*EDGE_CASE_COORDINATES),
        )
        return {
            "business_id": self.an_id(BUSINESSES),
            "name": self.text(),
            "stars": self.pick(None, math.nan, 1.0, 2.5, 4.0, 4.5),
            "review_count": self.count(),
            "is_open": self.pick(None, 0, 1, 1, 1, 1),
            "categories": self.pick(*CATEGORY_LISTS),
            "latitude": latitude,
            "longitude": longitude,
            "state": self.pick(None, "", "QN", "QN", "QN", "QN", "qn", "ZW "),
            "postal_code": self.pick(None, "", "01234", "1234", "1234 "),
        }

    def checkin(self):
        slots = self.dice.sample(["Mon-0", "Fri-20", "Sun-23"], self.dice.randrange(4))
        return {
            "business_id": self.an_id(BUSINESSES),
            "time": {slot: self.count() for slot in slots},
        }

    def review(self, review_id):
        votes = {vote: self.count() for vote in ("useful", "funny", "cool")}
        stars = self.pick(None, math.nan, 1.0, 3.0, 4.0, 5.0)
        return {
            "review_id": review_id,
            **self.pair(),
            "stars": stars,
            **votes,
            **self.posting(),
        }

    def tip(self):
        return {**self.pair(), "likes": self.count(), **self.posting()}

    def posting(self):
        return {"text": self.text(), "posted_at": self.time()}

    def photo(self, photo_id):
        label = self.pick(
            None,
            "",
            "food",
            "Food",
            " food",
            "interior",
            "exterior",
            "drink",
            "menu",
            "inside",
        )
        return {
            "photo_id": photo_id,
            "business_id": self.an_id(BUSINESSES),
            "label": label,
        }

    def rating_line(self):
        pair_csv = ",".join(self.pair().values())
        rating_csv = f"{pair_csv},{self.pick(*STAR_TEXTS)}"
        line = self.pick(
            rating_csv,
            rating_csv,
            rating_csv,
            rating_csv,
            f"{rating_csv},extra",
            pair_csv,
            "",
            ",,",
            "user_id,business_id,stars",
        )
        return {
            "file_name": self.pick(
                "a.csv", "a.csv", "A.csv", "", "x/y z%.csv", "late.csv"
            ),
            "line": line,
        }

    def json_line(self):
        records_by_kind = {
            "user": self.user(),
            "business": self.business(),
            "checkin": self.checkin(),
            "review": self.review(self.pick(None, 5, *(f"r{i}" for i in range(20)))),
            "tip": self.tip(),
            "photo": self.photo("p"),
        }
        kind = self.pick(*records_by_kind)
        record = {"origin": {"business_id": "nested", "stars": 0}}
        for field, value in records_by_kind[kind].items():
            if field == "posted_at":
                value = self.pick(*TIME_TEXTS)
            elif isinstance(value, (int, float)) and field != "review_id":
                value = (
                    None
                    if math.isnan(value)
                    else self.pick(value, value, str(value), "n/a")
                )
            if self.dice.random() > 0.05:
                record[field] = value
        if self.dice.random() < 0.1:
            record[self.pick("business_id", "time")] = self.pick(None, 7, ["b1"], True)
        line = json.dumps(record, ensure_ascii=self.pick(True, False))
        if self.dice.random() < 0.2:
            malformed_lines = (
                "",
                "null",
                "7",
                line[:-1],
                line + line,
                f"{line},{line}",
                f"[{line}]",
                f"{line}]",
                f"{line} x",
            )
            line = self.pick(*malformed_lines, line.replace('"', "'"), f" \t{line} ")
        return {
            "kind": (
                kind if self.dice.random() > 0.03 else self.pick("", "User", "menu")
            ),
            "line": line,
        }
