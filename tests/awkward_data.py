"""Edge-case input tables that satisfy only their key constraints. All text is synthetic."""

import random
from datetime import date, datetime, timedelta

from tests.builders import make_quote, rate

MAX_RATE = "99999999999999.9999"

_SPELLINGS = {
    "US DOLLAR": ["US DOLLAR", "US DOLLAR", " us dollar  "],
    "EURO": ["EURO", "Euros", "euro pound"],
    "KRONE": ["DANISH KRONA", "danish kroner ", "DANISH KRONE"],
    "SKELL": ["Örvane skell", "ÖRVANE SKELL"],
    "BLANK": ["", "  "],
}
_UNMATCHED_LABELS = [
    "NAIRA",
    " poeso",
    "US DOLLAR\t",
    "\u00a0EURO",
    "sdr\t",
    "T_L",
    "TAL",
    "?",
    "💱",
]
_EDGE_CASE_TEXT = [
    None,
    "",
    " ",
    "NULL",
    '"NULL"',
    'say "hi"',
    '"',
    '""',
    "a\tb",
    "a\nb",
    "a\r\nb\r",
    "\n",
    "back\\slash\\",
    '\\"',
    "#hash",
    "💱" * 50,
    "x" * 51,
    "EURO".ljust(51),
]
_EDGE_CASE_RATES = [
    (0, 0, 0),
    (-5, -4, -3),
    (99, 100, 101),
    ("99.0001", 100, "100.9999"),
    (MAX_RATE, MAX_RATE, MAX_RATE),
    (f"-{MAX_RATE}", MAX_RATE, 0),
    (MAX_RATE, f"-{MAX_RATE}", MAX_RATE),
    ("0.0001", "0.0001", "0.0002"),
]
_VALID_FIELDS = ["2020-03-02", "US DOLLAR", "2020", "March", "1.5", "2", "-2.5000"]
_EDGE_CASE_DATES = ["2021-02-29", "2020-02-29", "0000-01-01", "0001-01-01"]
_QUOTING_CASES = ['"a,b"', '"a ""b"""', 'a"b', '"a"b', '"open', '""']
_EDGE_CASE_FIELDS = [
    [*_EDGE_CASE_DATES, "2020-3-2", " 2020-03-02", "2020-03-02\n"],
    [*_QUOTING_CASES, "NULL", " ", "💱" * 50, "x" * 51, "%09\t\0"],
    ["0", "99999", "-1", "２０２０", '"20"', "20 "],
    ['"two\r\nlines"', "back\\", "y" * 5000, '"' + 'y""' * 20_000 + '"'],
    [MAX_RATE, "100000000000000", "1.", ".5", "1.23456", "+1", "1e3", "", '"7"'],
    ["NULL", "-0", "1,5", "٣"],
    ["2\r", "2\n", "2,", '"2" '],
]


def generate_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    quotes = _generate_quotes(rng)
    return {
        "rate_quotes": quotes,
        "staged_quotes": _generate_staged_quotes(rng, quotes),
        "quote_feed": _generate_feed(rng, quotes),
        "quote_fixes": _generate_fixes(rng, quotes),
        "quote_reviews": _generate_reviews(rng, quotes),
        "extract_lines": _generate_lines(rng, quotes),
        "extract_files": [
            (file_id, 1, "rates.csv", datetime(2022, 7, 15), declared_count)
            for file_id, declared_count in [
                (1, None),
                (2, 5),
                (3, 9999),
                (8, 0),
                (9, 4),
            ]
        ],
        "label_rules": [
            (30, "contains", "euro", "single currency"),
            (10, "equals", "danish krona", "Euro "),
            (20, "EQUALS", "US DOLLAR", "never"),
            (40, "contains", "T_L", "underscore"),
            (50, "equals", "", "blank"),
            (60, "contains", "CURRENCY", "SINGLE CURRENCY"),
            (70, "equals", " NAIRA", "never"),
        ],
        "currency_names": [
            (name, "Q") for name in ("US DOLLAR", " euro", "EURO", "TEL", "TOL")
        ],
    }


def _generate_quotes(rng: random.Random) -> list[tuple]:
    starts = [date(year, 12, 24) for year in (2001, 2013, 2014, 2016, 2021)] + [
        date(2022, 7, 6)
    ]
    days = [start + timedelta(n) for start in starts for n in range(14)]
    rows = []
    for source in (1, 2, 3, -4):
        for spellings in _SPELLINGS.values():
            for day in rng.sample(days, rng.choice([40, 70])):
                base = (
                    100
                    + (day.year - 2013) * 2
                    + rng.choice([0, 0, 0, 0, 0, 0.0001, 0.25, 1])
                )
                typos = [(base, base * 10, base), (base / 10, base, base), base * 2]
                anomaly = rng.choice(
                    [*_EDGE_CASE_RATES, *typos, *typos, (base, base, base + 50)]
                )
                value = anomaly if rng.random() < 0.15 else base
                rows.append((day, value, rng.choice(spellings), source))
    rows += [(rng.choice(days), 7, label, 1) for label in _UNMATCHED_LABELS]
    rows += [
        (day, 3, "US DOLLAR", 5)
        for day in (date(1, 12, 1), date(1582, 10, 9), date.max)
    ]
    rows += [
        (date(2010 + n, 12, day), _EDGE_CASE_RATES[n], "US DOLLAR", 6)
        for n in range(8)
        for day in (1, 2)
    ]
    # Add a hot key with exact and conflicting duplicates, making up about a third of all rows.
    hot_key_rates = [100, 100, *[round(100 + 1.04**n, 4) for n in range(200)]]
    rows += [
        (date(2022, 7, 7), rng.choice(hot_key_rates), "US DOLLAR", 2)
        for _ in range(500)
    ]
    ids = rng.sample(range(-1000, 2**40, 997), len(rows))
    quotes = [make_quote(row_id, *row) for row_id, row in zip(ids, rows)]
    return [
        _corrupt_date_parts(rng, row) if rng.random() < 0.1 else row for row in quotes
    ]


def _corrupt_date_parts(rng: random.Random, row: tuple) -> tuple:
    year, month = row[4:6]
    month_variants = [month.upper() + "  ", f" {month}", month[:3], f"{month}\t", "May"]
    return (
        *row[:4],
        rng.choice([year, year, year % 100]),
        rng.choice(month_variants),
        *row[6:],
    )


def _make_unvalidated_row(rng: random.Random, row: tuple) -> tuple:
    """Return a row's source and quote columns, randomly injecting nulls and edge-case values."""
    values = list(row[1:])
    if rng.random() < 0.15:
        values[rng.randrange(1, 8)] = None
    if rng.random() < 0.25:
        values[rng.choice([2, 4])] = rng.choice(_EDGE_CASE_TEXT)
    if rng.random() < 0.15:
        values[6] = rate(rng.choice([1, 5000]))
    return tuple(values)


def _generate_staged_quotes(rng: random.Random, quotes: list[tuple]) -> list[tuple]:
    rows = []
    for source, extracts in {1: (1, 5, 9), 2: (2, 6), 3: (3,), -4: (4,)}.items():
        pool = [row for row in quotes if row[1] == source][:60]
        for extract in extracts:
            rows += [
                (extract, n * 3, *_make_unvalidated_row(rng, rng.choice(pool)))
                for n in range(1, 90)
            ]
    rows.append((7, 1, -4, *[None] * 7))
    return rng.sample(rows, len(rows))


def _random_timestamp(rng: random.Random) -> datetime:
    return datetime(
        2022, rng.choice([7, 10]), rng.choice([1, 9, 12]), rng.choice([0, 23])
    )


def _generate_feed(rng: random.Random, quotes: list[tuple]) -> list[tuple]:
    pool = quotes[:150] + [
        make_quote(0, f"2022-07-{n:02}", 120 + n, source=9) for n in range(1, 15)
    ]
    ids = rng.sample(range(10**6), 400)
    messages = [
        (n, _random_timestamp(rng), *_make_unvalidated_row(rng, rng.choice(pool)))
        for n in ids
    ]
    messages += rng.choices(messages, k=40) + [messages[0]] * 200
    return rng.sample(messages, len(messages))


def _generate_fixes(rng: random.Random, quotes: list[tuple]) -> list[tuple]:
    ids = [row[0] for row in quotes[:25]] + [1]
    operations = ["update", "update", "delete", "hold", "DELETE", None]
    return [
        (
            fix_id,
            rng.choice(ids),
            _random_timestamp(rng),
            rng.choice(operations),
            *[rate(rng.choice([None, 0, fix_id])) for _ in range(3)],
            None,
        )
        for fix_id in range(100)
    ]


def _generate_reviews(rng: random.Random, quotes: list[tuple]) -> list[tuple]:
    ids = [row[0] for row in quotes[:200]] + [1]
    return [
        (n, rng.choice(ids), _random_timestamp(rng), rng.choice([True, False, None]))
        for n in range(300)
    ]


def _generate_lines(rng: random.Random, quotes: list[tuple]) -> list[tuple]:
    texts = [",".join(map(str, row[2:])) for row in quotes[:70] + quotes[-20:]]
    for i, fields in enumerate(_EDGE_CASE_FIELDS):
        before, after = _VALID_FIELDS[:i], _VALID_FIELDS[i + 1 :]
        texts += [",".join([*before, field, *after]) for field in fields]
    texts += [",".join(f'"{field}"' for field in _VALID_FIELDS), ",,,,,,", "<html>"]
    texts += [
        "Rate_Date,Currency",
        "rate_date,currency",
        "\ufeffRate_Date",
        *_EDGE_CASE_TEXT,
    ]
    lines = [
        (rng.randrange(1, 5), n, rng.choice([1, 2]), text)
        for n, text in enumerate(texts, 1)
    ]
    return [*lines, (8, 1, 1, "Rate_Date")]
