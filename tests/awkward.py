"""Synthetic dataset in which nearly every row is an edge case: ties, boundaries, duplicates and malformed cells."""

from __future__ import annotations

from datetime import timedelta
from random import Random

from tests.tables import (
    HEADERS,
    instant,
    line,
    to_money,
    make_report_request,
    make_sheet_row,
    make_upload,
)
from tillstar.schema import SHEET_HEADERS

# U+FF5E sorts before U+1F600 by code point, but after it in UTF-16.
PRODUCT_CODES = [
    "AB-1",
    "ab 1",
    "Ab1",
    "007",
    "7",
    "\uff5e",
    "\U0001f600",
    'say "hi", twice',
    "two\nlines",
    "c\r\nd",
    " padded ",
    "back\\slash\\",
    "É",
    "é",
    "e\u0301",
    "NA",
    "-",
    " ",
    "#1",
    "null",
    "x" * 700,
]
SELLER_NAMES = [
    "Ann",
    "ann",
    "Anne",
    "Annie",
    "Bo",
    "B",
    "Bob",
    "Rob",
    "Robs",
    "王伟",
    "王芳",
    "\U0001f600a",
    "\U0001f601a",
    "O'Hara, Kim",
    "Zed",
    "Zde",
    "Öz",
    "öZ",
    "never sold",
    "y" * 300,
    "y" * 150 + "z" + "y" * 149,
]
COMPANY_NAMES = ["Swift", "UNKNOWN", "unknown", "Slow, Ltd.", "顺丰", "unused"]

SALE_DATES = [
    "2024-12-29",
    "2024-12-31",
    "2025-01-01",
    "2025-03-09",
    "2025-11-02",
    "2025-12-01",
    "2025-12-31",
    "2026-01-01",
    *(f"2026-01-{day:02d}" for day in range(8, 27)),
]
TIMES_OF_DAY = ["00:00", "10:00", "10:00", "23:59:59.999999", "12:30:00.120"]

VALID_CELLS = {
    "time_text": [
        "2026-01-19",
        "2026/01/20 23:59",
        " 01/21/2026T08:00:59\t",
        "2025-03-09 02:30",
        "2025-11-02 01:30",
        "2026-01-18 20:30",
        "2024-02-29",
        "1900-01-01",
        "2199-12-31 23:59:59",
        "1969-12-31 23:59:59",
    ],
    "product": [
        "AB-1",
        "\u00a0AB-1\u3000",
        "new",
        "New",
        " NA ",
        "\u200b",
        'a,"b"',
        "two\nlines",
        "e\u0301",
        "\x1f7",
    ],
    "seller": ["Ann", " Ann", "ANN", "王伟", "New  Seller", "c\r\n\r\nd"],
    "unit_price": [
        "10",
        "2.675",
        ".5",
        "2.",
        "+1.2E+2",
        "-0.004",
        "0",
        "0e99",
        "1e-99",
        " 3\u2003",
        "9999999999.994",
    ],
    "units": [
        "1",
        "0.005",
        "2.5",
        "1e0",
        "0000000000000000000000000000000000000000003",
    ],
    "total_price": [
        "10",
        "10.05",
        "10.06",
        "0.5",
        "2.68",
        "-0",
        "120",
        "1.00499999999999999999999999999999999999999999",
    ],
    "shipping_company": [
        "Swift",
        "swift",
        "UNKNOWN",
        None,
        "",
        "  ",
        "N/A",
        " N/A",
        "Fresh Freight",
    ],
}
MISSING_CELLS = [None, "", "NA", "#N/A N/A", "null", "-nan"]
FATAL_CELLS = {
    "time_text": [
        None,
        " ",
        "2025-02-29",
        "1899-12-31",
        "2200-01-01",
        "2026-1-19",
        "2026-01-19 24:00",
        "2026-01-19 10:00:60",
        "2026-01-19  10:00",
        "2026-01-19T10:00Z",
        "13/01/2026",
        "\uff12026-01-19",
        "2026-01-19 10:00:00.5",
    ],
    "unit_price": [
        "$5",
        "1,000",
        " ",
        "1d",
        "Infinity",
        " NaN",
        "1e100",
        "0x10",
        ".",
        "1e12",
        "9999999999.995",
        "-0.005",
    ],
    "units": ["0", "0.004", "-1", "\u0663", "1 2", "1e99"],
    "total_price": ["-1", "-1e10", "1.2.3", "1e"],
}
LINE_ENDINGS = ["\n", "\r\n", "\n\n", "\r\n\r\n"]
SOURCE_PATHS = [
    "a/one.xlsx",
    "b\\one.xlsx",
    "one.xlsx",
    "a/One.xlsx",
    "a/file 1.xlsx",
    "x/y\\file 2.xlsx",
    "a/",
    "销%20.xlsx",
]

VALID_DATE_STRINGS = [
    "2026-01-12",
    "2026-01-18",
    "2026-01-31",
    "2025-01-01",
    "2024-12-31",
    "2025-12-01",
    "1900-01-01",
    "2199-12-31",
]
INVALID_DATE_STRINGS = [
    None,
    "",
    "2025-02-29",
    " 2026-01-12",
    "2026-01-12\n",
    "2026-1-12",
    "1899-12-31",
    "2026-01-12T00:00",
]
REPORT_NAMES = [
    "weekly-summary",
    "seller-ranking",
    "top-products",
    "shipping-breakdown",
    "data-quality",
    "data-quality-samples",
]


def generate_edge_case_tables(seed: int) -> dict:
    """Return edge-case tables as keyword arguments for :func:`tests.tables.write_data_dir`."""
    rng = Random(seed)
    uploads, rows = _generate_sheets(rng)
    upload_ids = [*(upload["upload_id"] for upload in uploads), 998, 999]
    return {
        "lines": _lines(rng),
        "products": PRODUCT_CODES,
        "sellers": SELLER_NAMES,
        "companies": COMPANY_NAMES,
        "uploads": uploads,
        "rows": rows,
        "csv_files": _generate_csv_files(rng),
        "requests": [_generate_request(rng) for _ in range(200)],
        "undos": [
            (rng.choice(upload_ids), rng.choice([*upload_ids, *[None] * 20]))
            for _ in range(25)
        ]
        * 2,
    }


def _lines(rng: Random) -> list[dict]:
    """Generate sales lines from files that include full duplicates, partial duplicates and boundary overlaps.

    Foreign keys are skewed towards id 1, and the two highest ids have no matching dimension row.
    """

    def random_dimension_id(names: list[str]) -> int:
        return 1 if rng.random() < 0.35 else rng.randint(1, len(names) + 2)

    def generate_sale() -> dict:
        price = to_money(
            rng.choice(
                [10] * 12 + [9.99, 20, 20.01, 30, 30.01, 3.33, 0.01, 0, -4, 5000]
            )
        )
        units = to_money(rng.choice([1] * 6 + [2, 0.5, 2.5, 0.01, 0, -1]))
        total = to_money(price * units) + to_money(
            rng.choice([0] * 9 + [0.01, 0.05, -0.05, 0.06, -0.06, 5, 5.01, -30])
        )
        sale_time = instant(f"{rng.choice(SALE_DATES)} {rng.choice(TIMES_OF_DAY)}")
        company_id = rng.choice(
            [
                None,
                random_dimension_id(COMPANY_NAMES),
                random_dimension_id(COMPANY_NAMES),
            ]
        )
        ingested_at = sale_time + timedelta(days=rng.choice([0, 0, 1, 2, 8, 60]))
        return line(
            sale_time,
            random_dimension_id(PRODUCT_CODES),
            random_dimension_id(SELLER_NAMES),
            company_id,
            price,
            units,
            total,
            ingested_at=ingested_at,
        )

    files = [
        [generate_sale() for _ in range(size)]
        for size in [400, 1, 2, 3, *(rng.randint(4, 40) for _ in range(20))]
    ]
    files += [
        files[1],
        files[2],
        files[2],
        files[5],
        files[5],
        files[6][::2],
        files[7] + files[7][:2],
    ]
    files += [
        files[file_index][-2:] + files[file_index + 1][:2]
        for file_index in range(8, 16)
    ]
    files.append(
        [
            line(
                "2025-12-31 23:59:59",
                price="9999999999.99",
                units="9999999999.99",
                total="-9999999999.99",
            )
        ]
    )
    lines = [
        sale
        | {"source_file": f"file {file_index}.xlsx", "source_row_number": row_number}
        for file_index, sales in enumerate(files)
        for row_number, sale in zip(
            sorted(rng.sample(range(len(sales) + 6), len(sales))), sales
        )
    ]
    lines[-1]["source_row_number"] = 2**31 - 1
    return [
        sale | {"line_id": line_id}
        for sale, line_id in zip(lines, rng.sample(range(1, 9000), len(lines)))
    ]


def _generate_sheet(rng: Random, upload_id: int) -> tuple[dict, list[dict]]:
    headers = rng.sample(HEADERS, len(HEADERS)) + rng.choice(
        [[], [], ["Note"], [None], ["Units"]]
    )
    if rng.random() < 0.15:
        headers[0] = rng.choice([headers[0].lower(), f"{headers[0]} "])
    fatal_column = rng.choice([*FATAL_CELLS, *[None] * 6])
    rows = []
    for row_number in range(2, 2 + rng.choice([0, 1, 3, 8, 8, 70])):
        cells = {column: rng.choice(values) for column, values in VALID_CELLS.items()}
        if rng.random() < 0.2:
            cells[rng.choice(list(VALID_CELLS)[1:])] = rng.choice(MISSING_CELLS)
        if fatal_column and rng.random() < 0.6:
            cells[fatal_column] = rng.choice(FATAL_CELLS[fatal_column])
        missing_columns = {
            column: None
            for header, column in SHEET_HEADERS.items()
            if header not in headers
        }
        rows.append(make_sheet_row(upload_id, row_number, **(cells | missing_columns)))
    return (
        make_upload(
            upload_id,
            rng.choice(SOURCE_PATHS),
            f"2026-02-0{rng.randint(1, 6)}",
            headers,
        ),
        rows,
    )


def _generate_sheets(rng: Random) -> tuple[list[dict], list[dict]]:
    """Generate uploads and their rows. Some rows are duplicated, and the first three sheets have no upload record."""
    sheets = [
        _generate_sheet(rng, upload_id) for upload_id in rng.sample(range(1, 500), 60)
    ]
    rows = [row for _, sheet_rows in sheets for row in sheet_rows]
    rows += rng.sample(rows, len(rows) // 5)
    rng.shuffle(rows)
    return [upload for upload, _ in sheets[3:]], rows


def _generate_csv_files(rng: Random) -> list[dict]:
    def format_cell(text: str | None) -> str:
        text = text or ""
        needs_quotes = any(char in text for char in ',"\r\n') or rng.random() < 0.1
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    files = []
    for _ in range(40):
        upload, rows = _generate_sheet(rng, 0)
        records = [upload["header_cells"]]
        for row in rows:
            cells = [
                row.get(SHEET_HEADERS.get(header), "other\\") for header in records[0]
            ]
            records.append(rng.choice([cells] * 12 + [cells[:-1], [*cells, "surplus"]]))
        text = "".join(
            rng.choice(LINE_ENDINGS) + ",".join(map(format_cell, record))
            for record in records
        )
        text = (
            rng.choice(["", "\ufeff"])
            + rng.choice([text, text.lstrip("\r\n")])
            + rng.choice(["", "\r\n"])
        )
        files.append(upload | {"file_text": text})
    nearly_empty_texts = ["", "\ufeff", "\n\r\n", ",", '""', ",".join(HEADERS) + "\n,"]
    return files + [make_upload(0) | {"file_text": text} for text in nearly_empty_texts]


def _generate_request(rng: Random) -> dict:
    return make_report_request(
        rng.choice([*REPORT_NAMES * 3, "Top-Products"]),
        *(rng.choice(VALID_DATE_STRINGS * 10 + INVALID_DATE_STRINGS) for _ in range(2)),
        row_limit=rng.choice(
            [None] * 6
            + ["1", "3", "050", "51", "200", "201", "0", "+5", "1000000000", ""]
        ),
        tol=rng.choice(
            [None] * 4
            + [
                "0",
                "0.049999",
                "0.05",
                "0.059999",
                "5",
                "5.000001",
                "30",
                ".5",
                "1.",
                "-1",
            ]
        ),
    )
