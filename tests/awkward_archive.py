"""Edge-case archive data with many nulls, ties, duplicates and malformed values.

All names, addresses and corrupted values are synthetic.
"""

from datetime import date, datetime, timezone
from decimal import Decimal
from random import Random

# The first two have the same Pacific local time (DST ends); the last two are a microsecond apart.
TIMES = [
    datetime(2023, 11, 5, 8, 30, tzinfo=timezone.utc),
    datetime(2023, 11, 5, 9, 30, tzinfo=timezone.utc),
    datetime(2024, 3, 10, 10, 0, 0, 1, tzinfo=timezone.utc),
    datetime(2024, 3, 10, 10, 0, 0, 2, tzinfo=timezone.utc),
]

# U+FF5E sorts before the emoji by code point, but after it by UTF-16 code unit.
NAMES = [None, "", " Ada", "Ada", "ada", "Straße", "Brın", "Жан", "～", "😀"]
EMAILS = [
    None,
    "",
    "plain",
    "a@",
    "@b",
    "a@b@c",
    "x@none.invalid",
    "É@x.test",
    "é@x.test",
]
ORDER_DATES = [
    None,
    "",
    "n/a",
    "05.04.2023",
    "2023-02-30",
    "0000-01-01",
    "12:30",
    "2023-04",
    "2023-4-5",
    " 2023-03-12 02:30:00 ",
    "2023-01-01",
    "2022-12-31T22:00:00-05:00",
    "2023-01-01T00:30+01:00",
    "2023-06-01T10:00:00.123456789Z",
    "2023-06-01 24:00:00",
    "2023-06-01 7:05",
    "1500-06-01",
]
NUMBER_TEXTS = [
    None,
    "",
    " ",
    "7",
    " 3 ",
    "+4",
    "-0",
    "007",
    "2.5",
    "1e3",
    ".5",
    "12,50",
    "NaN",
    "1e999",
    "1d",
    "\t3",
    "3\n",
    "٣",
    "2147483648",
    "9223372036854775808",
    "-9223372036854775808",
]
NOTES = [None, "", 'say "hi"', "back\\slash/", "two\nlines\t", "é😀"]


def make_edge_case_feeds(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate rows for every feed. Each entity is missing from at least one batch."""
    choice = Random(seed).choice

    def make_rows(count: int, *column_values) -> list[tuple]:
        sampled = [
            tuple(choice(values) for values in column_values) for _ in range(count)
        ]
        return sampled + sampled[::7]

    def make_csv_lines(count: int, keys: list[str]) -> list[tuple]:
        records = make_rows(
            count,
            ["", '""', "C-100001", "C-100002", "c-100001", "C-100001 ", *keys],
            [
                "",
                " ",
                "Ada",
                '"Lee, Ada"',
                '"Ada ""the"" Lee"',
                "#1",
                "back\\",
                '""""',
                "😀",
            ],
            ["", "Toys", " Toys "],
            ["", "2024-02-29", " 2024-01-05 ", "2023-02-29", "2024-1-5", "soon"],
            ["", "3", " +4 ", '"5"', "2.5", "12 pcs", "2147483648"],
            ["", "1.50", "2", "1e2", " .5"],
            ["", "Y", "N,surplus"],
        )
        lines = [",".join(record[: choice([7, 7, 7, 4, 1])]) for record in records]
        lines += ["", "  ", ",,,,,,", "\t", " \t\t ", "\t,\t"]
        return [(3 * i, line) for i, line in enumerate(lines)]

    ids_and_date = [*[NUMBER_TEXTS] * 3, ORDER_DATES]
    nulls = [None]
    customer_ids = list(range(-3, 40))
    linked_emails = [f"{pad}Link{n}@x.test" for n in range(60) for pad in ("", " ")]
    all_dates = [
        None,
        date(999, 1, 1),
        *(date(2024, month, 15) for month in range(1, 7)),
    ]
    return {
        "order_drops": make_rows(
            400,
            [None, 2**63 - 1, *[7] * 30, *range(120)],
            [None, 999, *[1] * 20, *customer_ids],
            [None, 999, *[2] * 20, *range(12)],
            ORDER_DATES,
            [None, 0, -1, *[1, 2, 2**31 - 1] * 4],
            [None, 0.0, -0.0, -2.5, *[0.004, 1.005, 2.675, 9.0, 1e12] * 3],
            [TIMES[0], TIMES[1], TIMES[3]],
        ),
        "customer_drops": make_rows(
            150,
            [None, *customer_ids],
            NAMES,
            NAMES,
            EMAILS * 12 + linked_emails,
            [None, "", "Town"],
            [None, "", "club", "Club "],
            [None, 1, 2, 3, 99],
            TIMES[1:],
        ),
        "product_drops": make_rows(
            60,
            [None, *range(12)],
            [None, "", "Red Kettle", " red KETTLE ", "Kite 7"],
            [None, "", "Kitchen", "Toys"],
            [None, "", "Brandless"],
            [None, "long " * 3000],
            [None, 0.0, -10.05, 10.05, 1.005, 0.05, 19.99, 123456789.125],
            TIMES[:3],
        ),
        "region_drops": make_rows(
            12, [None, 1, 2, 3], NAMES, [None, "North", "north"], TIMES[1:3]
        ),
        "drifted_order_drops": [
            *make_rows(
                30, *ids_and_date, nulls, NUMBER_TEXTS, nulls, NOTES, nulls, [TIMES[0]]
            ),
            *make_rows(1, *[nulls] * 9, [TIMES[1]]),
            *make_rows(
                60,
                *ids_and_date,
                NUMBER_TEXTS,
                NUMBER_TEXTS,
                NOTES,
                nulls,
                NOTES,
                [TIMES[2]],
            ),
        ],
        "sales_source": [
            row
            for batch_ts, dates in zip(
                TIMES, [all_dates[:2], all_dates[:5], all_dates[:4], all_dates]
            )
            for row in make_rows(
                60,
                [*[7] * 20, *range(-2, 50)],
                dates,
                [None, 1, 2, 3],
                [*NAMES, "😀" * 100, "x" * 100 + " "],
                EMAILS[:3],
                [None, 1, 2],
                [None, "Kite"],
                [None, "", "Toys", "y" * 51],
                [None, -1, 0, 2, 2**31 - 1],
                [None, Decimal("0.00"), Decimal("99999999.99")],
                [None, "", "Cash", "cash "],
                [None, "", "Ostland"],
                dates,
                [batch_ts],
            )
        ],
        "sheet_lines": make_csv_lines(80, ["C-200001", "C-200002"]),
        "sheet_change_lines": make_csv_lines(40, ["C-200001", "C-300001", "C-300002"]),
    }
