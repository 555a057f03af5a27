"""Synthetic test tables, including deliberately malformed values."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from larder.features import NUTRIENTS

FEATURES = NUTRIENTS.names
MONDAY = datetime(2025, 3, 3)

_TEXT = pa.string()
_LONG = pa.int64()
_TIME = pa.timestamp("us")
_POINT_TYPE = pa.list_(pa.float64())
_PRODUCT_FIELDS = dict.fromkeys(NUTRIENTS.columns, _TEXT)

SCHEMAS = {
    "food_products": {
        "row_id": _LONG,
        "code": _TEXT,
        **_PRODUCT_FIELDS,
        **dict.fromkeys(
            ["main_category", "country", "ingredients_text", "fiber_100g"], _TEXT
        ),
        "last_modified_at": _TIME,
    },
    "product_updates": {
        "update_id": _LONG,
        "code": _TEXT,
        "deleted": pa.bool_(),
        "modified_at": _TIME,
        "received_at": _TIME,
        **_PRODUCT_FIELDS,
    },
    "export_files": {
        "file_id": _LONG,
        "file_name": _TEXT,
        "sep": _TEXT,
        "received_at": _TIME,
    },
    "export_lines": {
        "line_id": _LONG,
        "file_id": _LONG,
        "line_no": _LONG,
        "line": _TEXT,
    },
    "text_lines": {
        "line_id": _LONG,
        "file_name": _TEXT,
        "source": _TEXT,
        "written_at": _TIME,
        "received_at": _TIME,
        "value": _TEXT,
    },
    "saved_models": {
        "run_id": _TEXT,
        "features": pa.list_(_TEXT),
        "feature_means": _POINT_TYPE,
        "feature_stds": _POINT_TYPE,
        "centres": pa.list_(_POINT_TYPE),
    },
    "documents": {"doc_id": _LONG, "text": _TEXT, "lang": _TEXT},
    "embeddings": {
        "vec_id": _LONG,
        "embedding": pa.list_(pa.float32()),
        "label": pa.int32(),
    },
}

# Baseline values of the six nutrients for five food types. Generated products cluster around them.
NUTRIENT_PROFILES = [
    (45, 1, 10, 9, 1, 0.1),
    (520, 30, 55, 45, 7, 0.3),
    (350, 3, 70, 4, 11, 1.0),
    (260, 18, 2, 1, 24, 2.2),
    (870, 96, 1, 1, 1, 0.1),
]

EDGE_CASE_NUMBERS = [
    *(
        None,
        "",
        " ",
        "n/a",
        "<0.5",
        "12 g",
        "1,234.5",
        "1 2",
        "-",
        ".",
        "e1",
        "1e",
        "--1",
    ),
    *(
        "5f",
        "5d",
        "0x10",
        "1_0",
        "inf",
        "nan",
        "NaN",
        "Infinity",
        "-Infinity",
        "+Infinity",
    ),
    *(
        "1,234",
        "1,5",
        ".5",
        "5.",
        "+3",
        " 2.5 ",
        "1e1",
        "1E-1",
        "007",
        "0",
        "-0",
        "-0.1",
    ),
    *("20", "20.01", "100", "100.0001", "1000", "1000,5", "1e999"),
]

PRODUCT_NAMES = [
    *(None, " z", "B", "a", "Tea", "tea", "Tea  tea. TEA"),
    *("Éclair\u00a0noir", 'say "hi"', "ｚ", "🍵"),
]
BRANDS = [
    None,
    "",
    ",",
    "Acme",
    "acme",
    " Acme , ACME,,Bolt ",
    "Bolt,Öko",
    "\u00a0Acme",
    "a;b",
]
WORDS = [
    "the",
    "The",
    "end",
    "end.",
    "Tea",
    "чай",
    "ЧАЙ",
    "a\u00a0b",
    "x\u2003y",
    "ｚ",
    "🍵",
    "42",
]
WHITESPACE = [" ", " ", "  ", "\t", "\x0b", "\f", " \t "]


def write(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every table as Parquet. Omitted tables are empty and omitted fields are null."""
    for name in SCHEMAS:
        pq.write_table(
            table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, pa.schema(SCHEMAS[name]))


def frame(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    arrow = table(name, rows)
    return spark.createDataFrame(
        arrow, from_arrow_schema(arrow.schema, prefer_timestamp_ntz=True)
    )


def make_nutrients(values) -> dict[str, str]:
    return dict(zip(FEATURES, map(str, values), strict=True))


def make_products(points) -> list[dict]:
    """Build a minimal product row for each feature vector."""
    return [
        {
            "row_id": n,
            "code": f"{n:05d}",
            "product_name": f"food {n}",
            **make_nutrients(point),
        }
        for n, point in enumerate(points)
    ]


def update(
    update_id: int, code: str, day: float, values=NUTRIENT_PROFILES[0], **fields
) -> dict:
    """Build an update dated ``day`` days after ``MONDAY``, with no ingestion delay by default."""
    event_time = MONDAY + timedelta(days=day)
    record = {
        "update_id": update_id,
        "code": code,
        "deleted": False,
        **make_nutrients(values),
    }
    return {**record, "modified_at": event_time, "received_at": event_time, **fields}


def make_models() -> list[dict]:
    """Build three saved models.

    The latest has a zero standard deviation, two identical centres and an outlying centre.
    """
    means = [300.0, 20.0, 30.0, 10.0, 9.0, 1.0]
    stds = [200.0, 25.0, 25.0, 15.0, 9.0, 1.5]
    centres = [
        [(x - m) / s for x, m, s in zip(profile, means, stds)]
        for profile in NUTRIENT_PROFILES
    ]
    variants = {
        "20240101T000000Z-0000000a": (stds, centres[:2]),
        "20250101T000000Z-0000000c": (
            [*stds[:5], 0.0],
            [*centres, centres[1], [50.0] * 6],
        ),
        "20240601T000000Z-0000000b": (stds, centres[::-1]),
    }
    return [
        dict(
            run_id=run_id,
            features=FEATURES,
            feature_means=means,
            feature_stds=s,
            centres=c,
        )
        for run_id, (s, c) in variants.items()
    ]


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(1)
    files, lines = _random_exports(rng)
    return {
        "food_products": [_random_product(rng, row_id) for row_id in range(-5, 900)],
        "product_updates": _random_updates(rng),
        "export_files": files,
        "export_lines": lines,
        "text_lines": [_random_text_line(rng, line_id) for line_id in range(400)],
        "saved_models": make_models(),
        "documents": [
            {
                "doc_id": n,
                "text": _text(rng, ["\n", "\r\n", " "]),
                "lang": rng.choice(["en", None]),
            }
            for n in range(60)
        ],
        "embeddings": _random_embeddings(rng),
    }


def make_tables_with_duplicates() -> dict[str, list[dict]]:
    ids = range(12)
    profile = (120.7, 0.1, 0.3, 0.3, 7.7, 0.1)
    product = {
        "code": "1",
        "product_name": "Tea",
        "brands": "Acme",
        "main_category": "tea",
    }
    texts = [
        ",".join(NUTRIENTS.headers),
        *(",".join(["Tea", "", *map(str, profile)]) for _ in ids),
    ]
    line = {
        "file_name": "a",
        "written_at": MONDAY,
        "received_at": MONDAY,
        "value": "tea tea",
    }
    return {
        "food_products": [
            {"row_id": n, "country": "fr", **product, **make_nutrients(profile)}
            for n in ids
        ],
        "product_updates": [update(1, "1", 0, profile) for _ in ids],
        "export_files": [
            {"file_id": 1, "file_name": "a", "sep": ",", "received_at": MONDAY}
        ],
        "export_lines": [
            {"line_id": n, "file_id": 1, "line_no": n + 1, "line": text}
            for n, text in enumerate(texts)
        ],
        "text_lines": [{"line_id": n, **line} for n in ids],
        "saved_models": make_models()[:1],
        "documents": [{"doc_id": n, "text": "tea\ntea"} for n in ids],
        "embeddings": [
            {"vec_id": n, "embedding": [0.1, 0.7], "label": n % 2} for n in ids
        ],
    }


def _text(rng: random.Random, separators=WHITESPACE) -> str | None:
    if rng.random() < 0.1:
        return rng.choice([None, "", " \t"])
    words = [
        rng.choice([*WORDS, f"w{rng.randrange(40)}"])
        for _ in range(rng.randrange(1, 25))
    ]
    return rng.choice(["", " "]) + "".join(
        word + rng.choice(separators) for word in words
    )


def _random_nutrients(rng: random.Random) -> dict[str, str | None]:
    """Generate nutrients. A third of results are duplicates; a third of the rest have edge cases."""
    if rng.random() < 1 / 3:
        return make_nutrients(NUTRIENT_PROFILES[2])
    values = make_nutrients(
        round(x * rng.uniform(0.7, 1.04), 2) for x in rng.choice(NUTRIENT_PROFILES)
    )
    if rng.random() < 1 / 3:
        for name in rng.sample(FEATURES, rng.choice([1, 1, 1, 2, 3, 6])):
            values[name] = rng.choice(EDGE_CASE_NUMBERS)
    return values


def _random_product_attributes(rng: random.Random) -> dict[str, str | None]:
    name = rng.choice([*PRODUCT_NAMES, *(f"Food {n}" for n in range(12))])
    return {
        "product_name": name,
        "brands": rng.choice(BRANDS),
        **_random_nutrients(rng),
    }


def _random_barcode(rng: random.Random) -> str:
    if rng.random() < 1 / 3:
        return "007"
    return rng.choice(["7", " 7", "", str(rng.randrange(300))])


def _random_product(rng: random.Random, row_id: int) -> dict:
    return {
        "row_id": row_id,
        "code": rng.choice(
            [None, _random_barcode(rng), str(rng.randrange(600)), str(row_id)]
        ),
        **_random_product_attributes(rng),
        "main_category": rng.choice([None, "tea", "Tea", "oil", ""]),
        "country": (
            "tiny"
            if row_id < -2
            else rng.choice([None, "France", "France", "france", ""])
        ),
        "ingredients_text": _text(rng),
        "fiber_100g": rng.choice(EDGE_CASE_NUMBERS),
        "last_modified_at": rng.choice(
            [None, MONDAY + timedelta(days=rng.randrange(-3, 20))]
        ),
    }


def _random_updates(rng: random.Random) -> list[dict]:
    updates = []
    for update_id in rng.sample(range(1000), 500):
        record = update(
            update_id,
            _random_barcode(rng),
            rng.randrange(80),
            **_random_product_attributes(rng),
        )
        record["deleted"] = rng.random() < 0.1
        record["received_at"] += timedelta(days=rng.choice([0, 0, 0, 12, 40]))
        updates.append(record)
    return updates + rng.sample(updates, 50)


def _random_text_line(rng: random.Random, line_id: int) -> dict:
    """Generate a text line. Week four is skipped; some delays equal the two-day lateness limit."""
    written_at = MONDAY + timedelta(
        weeks=rng.choice([0, 1, 2, 4, 5]), hours=rng.randrange(168)
    )
    delay_hours = rng.choice([-1, 0, 0, 47, 48, 48, 200])
    delay = timedelta(hours=delay_hours, microseconds=rng.randrange(2))
    return {
        "line_id": line_id,
        "file_name": f"{line_id % 7}.txt",
        "source": "silent" if line_id == 0 else rng.choice([None, "news", "News", ""]),
        "written_at": None if rng.random() < 0.05 else written_at,
        "received_at": written_at + delay,
        "value": None if line_id == 0 else _text(rng),
    }


def _random_exports(rng: random.Random) -> tuple[list[dict], list[dict]]:
    def format_field(value: str | None, sep: str) -> str:
        if value and (sep in value or value.startswith('"') or rng.random() < 0.2):
            return '"' + value.replace('"', '\\"') + '"'
        return value or ""

    def make_lines(sep: str, headers: list[str], n_rows: int) -> list[str]:
        texts = ["", " \t", sep.join(format_field(header, sep) for header in headers)]
        for _ in range(n_rows):
            values = dict(
                zip(NUTRIENTS.headers, _random_product_attributes(rng).values())
            )
            text = sep.join(
                format_field(values.get(header, "x"), sep) for header in headers
            )
            malformed = [
                text[: len(text) // 2],
                f'{text}{sep}"open{sep}',
                f'"{sep}',
                "",
                texts[2],
            ]
            texts.append(rng.choice(malformed) if rng.random() < 0.2 else text)
        return texts

    valid_headers = NUTRIENTS.headers
    contents = [
        ("\t", make_lines("\t", valid_headers, 200)),
        (",", make_lines(",", [*valid_headers[::-1], "extra"], 40)),
        (";", make_lines(";", ["code", *valid_headers], 3)),
        ("|", make_lines("|", valid_headers, 20)),
        (",", make_lines(",", valid_headers, 0)),
        (",", make_lines(";", valid_headers, 8)),
        ("\t", make_lines("\t", NUTRIENTS.columns, 8)),
        ("\t", make_lines("\t", ["product_name ", "Brands", *valid_headers[2:]], 8)),
        (",", ["", "\t"]),
        (";", []),
        (None, make_lines(",", valid_headers, 8)),
    ]
    files, lines = [], []
    for file_id, (sep, texts) in enumerate(contents):
        received_at = MONDAY + timedelta(days=rng.randrange(60))
        if sep:
            files.append(
                dict(
                    file_id=file_id, file_name="a.csv", sep=sep, received_at=received_at
                )
            )
        lines += [
            dict(file_id=file_id, line_no=2 * n + 1, line=t)
            for n, t in enumerate(texts)
        ]
    rng.shuffle(lines)
    return files, [{"line_id": line_id, **line} for line_id, line in enumerate(lines)]


def _random_embeddings(rng: random.Random) -> list[dict]:
    nan, infinity = float("nan"), float("inf")
    labelled = [
        (
            [rng.gauss(3 * (label % 3), 1), rng.gauss(label, 1), 0.5],
            rng.choice([label] * 9 + [None]),
        )
        for label in rng.choices(range(-1, 5), k=150)
    ]
    invalid = [
        None,
        [],
        [1.0],
        [1.0, None, 1.0],
        [nan, 1.0, 1.0],
        [1.0, -infinity, 1.0],
        [1.0] * 4,
    ]
    labelled += [
        *labelled[:20],
        ([9.0, 9.0, 0.5], 99),
        *((vector, 1) for vector in invalid),
    ]
    return [
        dict(vec_id=n, embedding=v, label=label)
        for n, (v, label) in enumerate(labelled)
    ]
