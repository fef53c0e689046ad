"""Small test tables covering the edge cases their schemas allow.

All data, including the corrupted text, is synthetic.
"""

import random
from datetime import UTC, datetime, timedelta

from clicktide.sources import tables
from tests.helpers import write_table

YEAR_1900_MS = -2_208_988_800_000
YEAR_2200_MS = 7_258_118_399_999
WEEK_START_MS = 1_740_960_000_000
WEEK_MS = 7 * 86_400_000

USERS = [
    None,
    "",
    " ",
    "null",
    "ann",
    "Ann",
    "ann ",
    "\u00e9",
    "e\u0301",
    "o'k\"",
    "\U0001f600",
    "\uffee",
    "a\nb",
]
URLS = [
    *(
        None,
        "",
        "./start",
        "./START",
        "./start#top",
        "./basket",
        "./basket?x=1",
        "./pay",
    ),
    *("./pay#done", "./ware?id=1", "./ware?id=2", "./ware?id=007", "./ware?id=3\n"),
    *("./ware?vid=7&id=x&id=8&id=9#id=1", "./ware?id=" + "9" * 19, "./ware#?id=4"),
    *("./ware?id=\u0663", "./guide?p=" + "x" * 3_000),
    *("./find?q=a,b", "./shelf?c=\U0001f600", "./shelf?c=\uffee", "?", 'a"\\b'),
]
CLICK_GAPS_MS = [
    0,
    0,
    1,
    99,
    100,
    9_999,
    10_000,
    59_999,
    60_000,
    60_001,
    600_000,
    600_001,
]
EDGE_CASE_TEXTS = [
    "",
    " ",
    "  ",
    "a",
    " a",
    "a  ",
    "a  b",
    "A\tb",
    "null \\N",
    "\u00e9 e\u0301\u00a0x",
    "\U0001f600 \uffee",
]
MALFORMED_CLICK_TEXTS = [
    *(
        "",
        "  ",
        "\t",
        "user, url, ms",
        "a,b",
        ",,",
        " ,u,1",
        "a, ,1",
        "a,u,",
        "a,u,1.5",
        "a,u,+1",
    ),
    *(
        "a,u,\u0661\u0662",
        "a,u,12345678901234",
        "a,u,\t1",
        "a,u,1\u2028",
        "a,u,- 1",
        "a;u;1",
    ),
]
INVALID_UTF8_BYTES = [
    b"\xff",
    b"\xc3",
    b"\xe2\x82",
    b"\xed\xa0\x80",
    b"\xf0\x9f\x98",
    b"\xc0\xaf",
    b"\x80",
]
FILE_NAMES = ["edge-1.txt", "007", "a b+c%20.txt", "_hidden", "\u00e9*.txt", "x=y:z"]


def _generate_ids(rng, num_rows):
    """Yield strictly increasing IDs from a negative base, with both small and very large gaps."""
    current_id = -5_000
    for _ in range(num_rows):
        current_id += rng.choice([1, 1, 2, 1_000, 10**12])
        yield current_id


def _generate_timestamps(rng, num_rows):
    """Yield mostly increasing timestamps with ties, boundary values, late events and clock resets."""
    now_ms = WEEK_START_MS
    for i in range(num_rows):
        if i < 4:
            yield [None, -60_001, -1, 0][i]
            continue
        now_ms += rng.choice(CLICK_GAPS_MS[: rng.choice([6, 6, 6, 12])])
        if rng.random() < 12 / num_rows:
            now_ms = max(
                now_ms, WEEK_START_MS + WEEK_MS * i // num_rows // 600_000 * 600_000
            )
        edge_cases = [
            None,
            0,
            -1,
            -7,
            YEAR_1900_MS,
            now_ms - 1,
            now_ms - 30_000,
            now_ms - 86_400_000,
        ]
        if i == num_rows - 10:
            yield YEAR_2200_MS
        else:
            yield rng.choice(edge_cases) if rng.random() < 0.15 else now_ms


def _generate_keyed_stream(rng, num_rows, hot_key, keys, values):
    rows = []
    for seq, ts_ms in zip(
        _generate_ids(rng, num_rows), _generate_timestamps(rng, num_rows)
    ):
        new_event = (
            hot_key if rng.random() < 0.4 else rng.choice(keys),
            rng.choice(values),
            ts_ms,
        )
        is_duplicate = len(rows) > 4 and rng.random() < 0.1 and ts_ms != YEAR_2200_MS
        rows.append((seq, *(rng.choice(rows)[1:] if is_duplicate else new_event)))
    return rows


def _generate_click_text(rng, clicks):
    _, user_id, url, ts_ms = rng.choice(clicks)
    text = rng.choice(["{}, {}, {}", "{},{},{}", "  {} ,{},  {} "]).format(
        user_id, url, ts_ms
    )
    return rng.choice(MALFORMED_CLICK_TEXTS) if rng.random() < 0.25 else text


def _generate_lines(rng, texts):
    return [
        (line_id, rng.choice(FILE_NAMES), text.replace("\n", ""))
        for line_id, text in zip(_generate_ids(rng, len(texts)), texts)
    ]


def _to_datetime(ts_ms, micros=0):
    if ts_ms is None:
        return None
    return datetime.fromtimestamp(0, UTC) + timedelta(
        milliseconds=ts_ms, microseconds=micros
    )


def _generate_records(rng, clicks):
    records = []
    partitions = [
        ("clicks", 0, 150),
        ("clicks", 1, 40),
        ("clicks", 2, 40),
        ("clicks", 3, 1),
    ]
    partitions += [
        ("quickstart-events", 0, 80),
        ("quickstart-events", 1, 20),
        ("Clicks", 0, 5),
    ]
    for topic, partition, num_rows in partitions:
        for offset, ts_ms in zip(
            _generate_ids(rng, num_rows), _generate_timestamps(rng, num_rows)
        ):
            text = " ".join(rng.choices([*EDGE_CASE_TEXTS, "line\nbreak"], k=3))
            value = (
                _generate_click_text(rng, clicks[:60]) if topic == "clicks" else text
            ).encode()
            value = rng.choice(
                [value] * 6 + [None, b"", rng.choice(INVALID_UTF8_BYTES) + value]
            )
            key = rng.choice([None, b"", b"ann", rng.choice(INVALID_UTF8_BYTES)])
            timestamp = _to_datetime(ts_ms, rng.choice([0, 999]))
            records += [
                (offset, topic, partition, key, value, timestamp, 0)
            ] * rng.choice([1, 1, 1, 3])
    return records


def _generate_commits(rng, records):
    group_partitions = [
        ("consumer-group", "clicks", 0),
        ("consumer-group", "clicks", 1),
        ("consumer-group", "Clicks", 0),
        ("Consumer-Group", "clicks", 2),
        ("other", "clicks", 0),
        ("other", "silent", 0),
    ]
    offsets = [record[0] for record in records if record[1:3] == ("clicks", 1)]
    return [
        (
            commit_id,
            *group_partitions[commit_id % len(group_partitions)],
            rng.choice(offsets) + rng.choice([0, 1]),
        )
        for commit_id in range(18)
    ]


def build_tables(seed=0):
    rng = random.Random(seed)
    clicks = _generate_keyed_stream(rng, 600, "kiosk_00", USERS, URLS)
    records = _generate_records(rng, clicks)
    feed_keys = [None, "", "k", "K", "k ", *(f"k{i}" for i in range(12))]
    tags = [None, "", "web", "a,b"]
    cells = [
        (user, "info", "last_url", "old", rng.choice(clicks)[3] or 0)
        for user in USERS[1:9]
    ]
    cells += [
        ("rowkey", "info", "a", None, YEAR_2200_MS),
        ("rowkey", "meta", "a", "", 0),
    ]
    cells += [
        ("kiosk_00", "info", "last_url", None, YEAR_2200_MS),
        ("ann", "meta", "theme", "x", 1),
    ]
    line_endings = ["", "\n", "\r\n", "\r", "\n\n", "\r\r\n", "\n\r"]
    documents = [
        (
            doc_id,
            "".join(rng.choices(EDGE_CASE_TEXTS + line_endings, k=doc_id % 7)),
            rng.choice([None, "en", "EN"]),
        )
        for doc_id in range(120)
    ]
    events = [
        (
            i // 2,
            timestamp and timestamp.replace(tzinfo=None),
            rng.choice([None, 1, 2]),
            rng.choice(tags),
        )
        for i, timestamp in enumerate(
            _to_datetime(ts_ms, 999) for ts_ms in _generate_timestamps(rng, 200)
        )
    ]
    rows_by_table = {
        tables.CLICK_LOG: clicks,
        tables.CLICK_LINES: _generate_lines(
            rng, [_generate_click_text(rng, clicks[:60]) for _ in range(200)]
        ),
        tables.TEXT_LINES: _generate_lines(
            rng, ["".join(rng.choices(EDGE_CASE_TEXTS, k=n % 4)) for n in range(120)]
        ),
        tables.TOPIC_RECORDS: records,
        tables.GROUP_OFFSETS: _generate_commits(rng, records),
        tables.LEFT_FEED: _generate_keyed_stream(
            random.Random(seed), 200, "beat", feed_keys, tags
        ),
        tables.RIGHT_FEED: _generate_keyed_stream(
            rng, 200, "k", [*feed_keys, "beat"], tags
        ),
        tables.KV_CELLS: cells,
        tables.DOCUMENTS: [*documents, (-1, None, "en")],
        tables.EVENTS: events,
    }
    return {table: rng.sample(rows, len(rows)) for table, rows in rows_by_table.items()}


def write(data_dir, most_rows=None, seed=0):
    for table, rows in build_tables(seed).items():
        write_table(table.path(data_dir), rows[:most_rows], table.schema)
