"""Small input tables made up mostly of edge cases. All rows, including corrupted text, are synthetic.

Values are drawn from short lists to produce duplicate keys, tied rankings and time gaps exactly at the thresholds.
"""

import random
from datetime import date, timedelta

from tests.support import END, START

LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1

USERS = [1] * 8 + [*range(2, 14), 0, -5, 2**53 + 1, LONG_MAX, LONG_MIN, None]
ITEMS = [*range(1, 13), 0, -1, LONG_MAX, None]
CATEGORIES = [10, 10, 10, 10, 9, 100, 0, -3, 2**40, None]
BEHAVIORS = (
    ["pv"] * 10 + ["cart", "fav", "buy"] * 3 + ["PV", " pv", "buy ", "", "点击", None]
)
EVENT_GAPS = [0, 0, 1, 59, 60, 299, 300, 1799, 1800, 1801, 3600, 3601, 86_399, 86_400]
ARRIVAL_DELAYS = [0, 0, 1, 5, 900, 7199, 7200, 7201, 90_000, 250_000, -1]
EDGE_CASE_TIMESTAMPS = [
    *(
        None,
        0,
        -1,
        -28_800,
        -28_801,
        615_657_000,
        START - 1,
        END,
        END + 1,
        START * 1000,
        LONG_MAX,
        LONG_MIN,
    ),
    *(
        -62_135_596_801,
        -62_135_596_800,
        -12_219_300_000,
        253_402_271_999,
        253_402_272_000,
    ),
]

EDGE_CASE_LINES = [
    *(
        "",
        "   ",
        "\t",
        ",,,,",
        "7",
        "1,2,3",
        "1,2,3,pv",
        "user_id,item_id,category_id,behavior,ts",
    ),
    *(
        f"1,2,3,pv,{START},extra",
        f"1,2,3,pv,{START},",
        f"1;2;3;pv;{START}",
        f"1,2,3,pv,{START}" * 200,
    ),
    *(
        f" \t007,2,3,pv,+{START} \t",
        f"7, 2 ,\t3,cart, {START}",
        f"1, 2, 3, pv, {START}",
        f"-0,-2,+3,fav,{START}",
    ),
    *(
        f'"7","2","3","buy","{START}"',
        f'7,2,"3,4",pv,{START}',
        f'"",2,3,"",{START}',
        f'7,2,3,"a""b",{START}',
    ),
    *(
        f'" 8 ",2,3," pv",{START}',
        f'"8",2,3,pv,{START},"x,y"',
        '"8",2',
        f'#8,"2",3,pv,{START}',
    ),
    *(
        f"７,2,3,pv,{START}",
        f"1.0,1e3,1_0,pv,{START}",
        f"1,2,3,pv,{START}.5",
        "1,2,3,pv,n/a",
        f"+,-,,pv,{START}",
    ),
    *(
        f"{2**63},{LONG_MIN},3,pv,{START}",
        f"1,2,3,pv,{2**63}",
        f"{'0' * 30}9,2,3,pv,{START}",
    ),
    *(f"\x0b7,2\x01,3 ,pv,{START}", f"7,2,3,pv,{START} ", f"NULL,2,3,NULL,{START}"),
]
DAILY_SUBTOTALS = [
    *(
        "2017-11-25_pv\t3",
        "2017-11-25_pv\t 4 ",
        "2017-11-25_buy\t-2",
        "2017-11-25_buy\t+2",
        "2017-11-25_add_cart\t1",
    ),
    *(
        "2017-11-25_PV\t1",
        " 2017-11-25_buy \t1",
        "_\t5",
        "a\tb_c\td\t6",
        "NULL_NULL\t1",
        "日_点击\t007",
    ),
    *(
        "",
        "\t",
        "2017-11-25_pv",
        "2017-11-25\t3",
        "2017-11-25_pv\t",
        "2017-11-25_pv\t3.0",
        "2017-11-25_pv\t3\t",
    ),
]
USER_SUBTOTALS = [
    *(
        "7\tpv\t3",
        "007\tbuy\t 2 ",
        " 7\tbuy\t-2",
        "8\tclick\t4",
        "9\t\t1",
        "10\tPV\t1",
        f"{LONG_MAX}\tfav\t1",
    ),
    *(
        "",
        "7\tpv",
        "7\tpv\t1\t",
        "\t7\tpv\t1",
        "\tpv\t1",
        '"7"\tpv\t1',
        "11\tcart\tmany",
        "7,pv,1",
    ),
]

# Synthetic file names that could break a file system or Spark's file listing, and lines a text reader could alter.
EDGE_CASE_FILE_NAMES = [
    "x" * 200,
    "x" * 300,
    "x" * 301,
    "用户行为日志_华东区域_十一月二十五日.csv",
    "a.csv._COPYING_",
    "",
    "~*% +/",
]
EDGE_CASE_FILE_NAMES += ["__HIVE_DEFAULT_PARTITION__", "日" * 70]
EDGE_CASE_LINES = [
    "\ufeff1,2,3,pv,4",
    "\ufeff1,2,3,pv,4",
    "\ufeff\ufeff",
    "\uffff\ufeff",
    "\uffff",
    "",
]


def _format_date(ts: int, offset_s: int = 28_800) -> str:
    return (date(1970, 1, 1) + timedelta(days=(ts + offset_s) // 86_400)).isoformat()


def _generate_events(rng: random.Random, count: int) -> list[tuple]:
    rows = []
    for _ in range(count):
        ts = (
            START
            + rng.choice([0, 1, 2, 4, 5, 7, 7, 8]) * 86_400
            + rng.choice(EVENT_GAPS)
        )
        ts = rng.choice(EDGE_CASE_TIMESTAMPS) if rng.random() < 0.08 else ts
        user_id, item_id, behavior = (
            rng.choice(USERS),
            rng.choice(ITEMS),
            rng.choice(BEHAVIORS),
        )
        rows += [
            (user_id, item_id, rng.choice(CATEGORIES), behavior, ts)
            for _ in range(rng.choice([1, 1, 1, 2, 3]))
        ]
    burst_events = [(77, 1000 + n, 55, "pv", START + 3570 + 2 * n) for n in range(30)]
    return [*rows, *burst_events, (99, 1, 10, "pv", START - 1)]


def _in_window(ts: int | None) -> bool:
    return ts is not None and START <= ts <= END


def _to_feed_row(rng: random.Random, event: tuple) -> tuple:
    arrival_ts = (event[4] if _in_window(event[4]) else START) + rng.choice(
        ARRIVAL_DELAYS
    )
    return (*event, arrival_ts, _format_date(arrival_ts + 86_400))


def _to_stored_row(rng: random.Random, event: tuple) -> tuple:
    event_dates = (
        [_format_date(event[4])] * 12 + [_format_date(event[4], 0)]
        if _in_window(event[4])
        else []
    )
    return (*event, rng.choice([*event_dates, None, "1970-01-01"]))


def _assign_lines_to_files(rng: random.Random, lines: list[str]) -> list[tuple]:
    file_names = [
        "a.csv",
        "A.csv",
        "007",
        "_hidden",
        "in/box 100%+=?*.csv",
        "日志.csv",
        "",
    ]
    return [
        (line_number, rng.choice(file_names), line)
        for line_number, line in enumerate(lines)
    ]


def tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for all input tables, keyed by table name."""
    rng = random.Random(seed)
    feed_events = _generate_events(rng, 500)
    csv_lines = [
        ",".join("" if value is None else str(value) for value in event)
        for event in _generate_events(rng, 300)
    ]
    return {
        "behavior_log": _generate_events(rng, 900),
        "behavior_lines": _assign_lines_to_files(rng, csv_lines + EDGE_CASE_LINES * 2),
        "behavior_feed": [_to_feed_row(rng, event) for event in feed_events],
        "stored_detail": [
            _to_stored_row(rng, event)
            for event in rng.sample(feed_events, 500) + _generate_events(rng, 20)
        ],
        "daily_count_lines": _assign_lines_to_files(rng, DAILY_SUBTOTALS * 3),
        "user_count_lines": _assign_lines_to_files(rng, USER_SUBTOTALS * 3),
    }
