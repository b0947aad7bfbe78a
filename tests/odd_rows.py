"""Small input tables covering edge cases. All messages, accounts and malformed payloads are synthetic.

The data is skewed: one author writes a third of the messages, one word appears in nearly all of them,
and one post has hundreds of words.
"""

import datetime
import json
import random
import re
import uuid
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tagcue.sources.pair_files import FILE_NAMES
from tagcue.sources.tables import SCHEMAS

START = datetime.datetime(2024, 3, 14, tzinfo=datetime.UTC)
FEED_START = datetime.datetime(2024, 4, 1, 22, tzinfo=datetime.UTC)
FIRST_ID = 2**53 + 1
HOT_AUTHOR_ID = 7

SUBJECTS = [
    (
        ["Dough", "crust", "wood_fired", "oven"],
        ["flour", "yeast", "knead", "hot_stone"],
    ),
    (
        ["Football", "goal", "derby!", "league"],
        ["match", "keeper", "score", "half-time"],
    ),
    (["Café", "espresso", "ÉTÉ", "beans"], ["roast", "crème", "cup", "morning"]),
    (["travel", "train", "none", "coast"], ["ticket", "delay", "view", "None"]),
]
FILLERS = [
    "the",
    "PIZZA!",
    "pizzas",
    "rt",
    "--",
    "HTTP://t.example/x",
    "h.t.t.p",
    "🍕",
    "a\xa0b",
    "x\u2003y",
    "\t\n",
]
PLACES = ["New York, NY", "são paulo", "!!!", "", "New_York", None]

_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    "array<bigint>": pa.list_(pa.int64()),
}


def write_tables(data_dir, **tables):
    """Append the rows to each named table as one Parquet file and return the data directory."""
    for name, rows in tables.items():
        schema = pa.schema(
            [
                (column, _TYPES[dtype])
                for column, dtype in map(str.split, SCHEMAS[name].split(", "))
            ]
        )
        table_dir = Path(data_dir, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(
                [dict(zip(schema.names, row)) for row in rows], schema
            ),
            table_dir / "_new",
        )
        (table_dir / "_new").rename(table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(data_dir)


def feed_time(minutes):
    return FEED_START + datetime.timedelta(minutes=minutes)


def live_message(
    message_id, text, tags=(), author=1, minute=0, mentions=(), place=None
):
    """Build the JSON payload of a live feed message sent `minute` minutes after `FEED_START`."""
    entities = {
        "hashtags": [{"text": tag} for tag in tags],
        "user_mentions": [{"id_str": account and str(account)} for account in mentions],
    }
    message = {
        "id_str": str(message_id),
        "timestamp_ms": str(round(feed_time(minute).timestamp() * 1000)),
        "text": text,
        "user": {"id_str": author and str(author)},
        "place": None if place is None else {"name": place},
        "entities": entities,
    }
    return json.dumps(message)


def page_message(message_id, body, tags=(), author=1, mentions=(), place=None):
    return {
        "id": f"tag:search.example,2024:{message_id}",
        "postedTime": "2024-03-14T23:30:00Z",
        "body": body,
        "actor": {
            "id": author,
            "location": None if place is None else {"displayName": place},
        },
        "entities": {
            "hashtags": [{"text": tag} for tag in tags],
            "user_mentions": [{"id": m} for m in mentions],
        },
    }


def page(*messages, more=True):
    """Build a JSON search response containing the given messages."""
    return json.dumps(
        {
            "tweets": [{"message": m} for m in messages],
            "related": {"next": "more" if more else None},
        }
    )


def _generate_message(rng):
    """Return a random `(text, tags, author, mentions, place)` tuple."""
    author = rng.choice([HOT_AUTHOR_ID] * 13 + [None, *range(10, 35)])
    subject = (
        rng.randrange(len(SUBJECTS))
        if author in (None, HOT_AUTHOR_ID)
        else author % len(SUBJECTS)
    )
    subject_tags, subject_words = SUBJECTS[subject]
    tags = rng.sample(subject_tags, rng.choice([0, 1, 3, 3, 4]))
    tags += rng.choices(
        ["pizza", "Pizza", "", "!!", None, f"rare{rng.randrange(9)}"],
        k=rng.choice([0, 0, 2]),
    )
    words = [
        "pizza",
        *rng.sample(subject_words, 2),
        *rng.choices(FILLERS, k=2),
        *(f"#{tag}" for tag in tags),
    ]
    mentions = rng.choices(
        [10 + subject, 20 + subject, HOT_AUTHOR_ID, 99, None],
        k=rng.choice([0, 0, 1, 2]),
    )
    return (
        " ".join(words[rng.random() < 0.1 :]),
        tags,
        author,
        mentions,
        rng.choice(PLACES),
    )


def _build_posts(rng):
    rows = []
    for i in range(160):
        text, tags, author, mentions, place = _generate_message(rng)
        posted_at = START + datetime.timedelta(minutes=150 * i)
        fetched_at = posted_at + datetime.timedelta(hours=rng.choice([0, 1, 50]))
        term = rng.choice(["pizza", "pizza", "Pizza", "", "a/b=c %", "007"])
        rows.append(
            (
                FIRST_ID + i,
                author,
                posted_at,
                fetched_at,
                term,
                text,
                place,
                tags,
                mentions,
            )
        )
    later = START + datetime.timedelta(days=12)
    long_text = " ".join(f"w{i}" for i in range(620))
    return [
        *rows,
        *rows[:6],
        (FIRST_ID + 1, 11, later, later, "pizza", None, None, ["goal", "goal"], None),
        (
            FIRST_ID + 2,
            None,
            None,
            rows[2][3],
            "pizza",
            "zzz tie",
            "Zurich",
            None,
            [None],
        ),
        (
            FIRST_ID + 900,
            12,
            START,
            START,
            "pizza",
            long_text,
            None,
            [f"t{i}" for i in range(12)],
            [],
        ),
        (-5, None, None, START, "pizza", "", None, [], []),
    ]


def _build_interactions(posts):
    def normalize_token(text):
        return re.sub(r"\W", "", text or "", flags=re.ASCII).lower() or None

    rows = []
    for post_id, _, _, fetched_at, _, body, place, tags, mentions in posts:
        tokens_by_kind = {
            "tag": [tag for tag in map(normalize_token, tags or []) if tag] or ["None"],
            "word": list(map(normalize_token, (body or "").split())),
            "mention": [str(account) for account in mentions or [] if account]
            or ["None"],
            "location": [normalize_token(place) or "None"],
        }
        for position, (kind, tokens) in enumerate(tokens_by_kind.items()):
            is_dropped = post_id % 23 == position
            is_late = post_id % 11 == position
            logged_at = fetched_at + datetime.timedelta(days=4 * is_late)
            rows += (
                []
                if is_dropped
                else [(post_id, kind, token, logged_at) for token in tokens]
            )
    literal_none_rows = [
        (post[0], kind, "None", post[3])
        for post in posts[::9]
        for kind in ("tag", "word")
    ]
    orphan_rows = [
        (1, "word", None, START),
        (2, "location", "rome", FEED_START),
        (3, "tag", "Été 🍕", START),
    ]
    return rows + literal_none_rows + orphan_rows


def _build_pair_lines(interactions):
    edge_case_lines = [
        "",
        ",",
        "17",
        "17,a,b",
        ",pizza",
        "17,goal,,",
        '"17","oven"',
        " 17, x ",
        "17,,x",
    ]
    lines = [
        (FILE_NAMES[kind], f"{post_id},{token or ''}")
        for post_id, kind, token, _ in interactions
    ]
    return lines + [
        (name, line) for name in FILE_NAMES.values() for line in edge_case_lines
    ]


def _build_search_pages(rng):
    def random_messages():
        return [
            page_message(FIRST_ID + rng.randrange(100, 220), *_generate_message(rng))
            for _ in range(12)
        ]

    valid = page_message(41, "pizza -- http://x", ["Oven"], mentions=[9], place="Rome")
    first_page = page(*random_messages())
    incomplete = [
        None,
        *(
            {key: value for key, value in valid.items() if key != missing_key}
            for missing_key in valid
        ),
        valid | {"id": "42"},
        valid | {"id": "a:b:"},
        valid | {"id": "x:1234567890123456789"},
        valid | {"actor": {"location": {}}},
        valid | {"entities": {"hashtags": [{"text": "a"}, None], "user_mentions": []}},
        valid | {"entities": {"hashtags": []}, "unknown": [1, {"body": "ignored"}]},
    ]
    runs = [
        [
            first_page,
            first_page,
            page(*incomplete),
            page(*random_messages(), more=False),
            page(*random_messages()),
        ],
        [page(*random_messages()), first_page[:-20], page(*random_messages())],
        [
            None,
            "<html>Bad gateway</html>",
            '{"error": "rate limit"}',
            "[]",
            "",
            first_page + "x",
            '{"tweets": [null]}',
        ],
        [
            page(*random_messages()) if page_number % 25 == 0 else page()
            for page_number in range(103)
        ],
        [page(), page()],
    ]
    return [
        (
            1000 * run + page_number,
            run,
            START + datetime.timedelta(days=4 * run, seconds=40 * (page_number // 2)),
            response,
        )
        for run, responses in enumerate(runs)
        for page_number, response in enumerate(responses)
    ]


def _build_live_feed(rng):
    arrivals = []
    for i in range(200):
        text, tags, author, mentions, place = _generate_message(rng)
        minute = 10 * rng.randrange(24) + 1440 * rng.choice([0, 1, 4])
        payload = live_message(i, text, tags, author, minute, mentions, place)
        delays = rng.choices([-3, 0, 0, 1, 60, 61, 2000], k=rng.choice([1, 1, 1, 2]))
        arrivals += [(minute + delay, payload) for delay in delays]
    deleted_ids = (3, 3, 50, FIRST_ID, "007", "1e3", 10**18)
    delete_notices = [
        json.dumps({"delete": {"status": {"id_str": str(message_id)}}})
        for message_id in deleted_ids
    ]
    malformed = [
        None,
        "",
        " \t",
        "null",
        "42",
        "[]",
        '[{"text": "pizza"}]',
        "{'text': 'pizza'}",
        arrivals[0][1][:-9],
    ]
    partial = [
        '{"text": "pizza flour  -- "}',
        '{"text": "", "id_str": "900", "entities": {"hashtags": [null, {}, {"text": "GOAL"}]}}',
        '{"text": null, "repost": {"text": "pizza", "id_str": "1"}}',
        '{"limit": {"track": 5}}',
        '{"delete": {}}',
        "{}",
        live_message(
            8,
            "pizza roast, other words under a known id",
            ["beans", "fresh"],
            author=12,
            minute=30,
        ),
    ]
    arrivals += [
        (7 * i, payload)
        for i, payload in enumerate(delete_notices + malformed + partial)
    ]
    return [
        (record_id, feed_time(minute), payload)
        for record_id, (minute, payload) in enumerate(arrivals)
    ]


def _model(rng, interactions):
    distinct_tokens = sorted(
        {(kind, token) for _, kind, token, _ in interactions if token}
    )
    vocabulary = [
        entry for entry in distinct_tokens if not re.match(r"w\d|rare|league", entry[1])
    ] + [("tag", "unused")]
    dictionary = [
        (3 * i + 10, kind, token) for i, (kind, token) in enumerate(vocabulary)
    ]
    tag_ids = [ordinal for ordinal, kind, _ in dictionary[:-1] if kind == "tag"]
    word_id = next(ordinal for ordinal, kind, _ in dictionary if kind == "word")
    cells = [
        (
            tag_id,
            ordinal,
            rng.choice([0.0, 0.1, 0.2, 0.3, 2.5, round(rng.uniform(0, 90), 6)]),
        )
        for tag_id in tag_ids
        for ordinal, _, _ in rng.sample(dictionary, 25)
    ]
    return dictionary, [
        *cells,
        (1, word_id, 99.0),
        (tag_ids[0], 2, 99.0),
        (word_id, word_id, 99.0),
        (1, 2, 99.0),
    ]


def _build_tables():
    rng = random.Random(5)
    posts = _build_posts(rng)
    interactions = _build_interactions(posts)
    dictionary, cells = _model(rng, interactions)
    query_texts = [
        None,
        "",
        "  ",
        "PIZZA pizza flour",
        "pizza,\tcup",
        "Keeper  match",
        "unknown",
        "#Goal",
        "@dough",
        "cup",
    ]
    return {
        "posts": posts,
        "interactions": interactions,
        "pair_lines": _build_pair_lines(interactions),
        "search_pages": _build_search_pages(rng),
        "live_feed": _build_live_feed(rng),
        "word_queries": list(enumerate(query_texts)),
        "track_terms": list(
            enumerate([*query_texts, "cup", "piz", "!!", "t3", "rare1"])
        ),
        "model_dictionary": dictionary,
        "model_cells": cells,
        "part": [
            (i, [None, "", "bolt", "Bolt", "nut", "nut", "gear"][i]) for i in range(7)
        ],
        "lineitem": [
            (
                max(0, rng.randrange(-20, 40)),
                rng.choice([None, *range(9)]),
                rng.choice([None, *range(12)]),
            )
            for _ in range(200)
        ],
    }


TABLES = _build_tables()
