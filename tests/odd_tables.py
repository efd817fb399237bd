"""Small input tables of edge-case rows. All data, including the corrupt files, is synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence
from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from foldline.sources.tables import SCHEMAS
from tests.media_files import encode_bmp, make_noise_image, make_sine_wave, encode_wav

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<float>": pa.list_(pa.float32()),
}
# Above 2**53, where a double can no longer distinguish consecutive IDs.
_FIRST_ID = 2**60


def write_table(path: Path, name: str, rows: Sequence[tuple]) -> None:
    """Write rows to a Parquet file using the named table's schema."""
    columns = (column.split() for column in SCHEMAS[name].split(", "))
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(directory: Path, **tables: Sequence[tuple]) -> str:
    """Write each table as Parquet and return the directory path for use as job input."""
    for name, rows in tables.items():
        write_table(directory / f"{name}.parquet", name, rows)
    return str(directory)


def _add_row_ids(rows: Sequence[tuple]) -> list[tuple]:
    rows_with_ids = [(_FIRST_ID + i, *row) for i, row in enumerate(rows)]
    random.Random(1).shuffle(rows_with_ids)
    return rows_with_ids


def _random_rows(count: int, *choices: Sequence) -> list[tuple]:
    rng = random.Random(2)
    return _add_row_ids([tuple(map(rng.choice, choices)) for _ in range(count)])


def _hourly_load() -> list[tuple]:
    rng = random.Random(3)
    timestamps = [
        str(datetime(2014, 12, 31, 12) + timedelta(days=364 * year, hours=hour))
        for year in range(-3, 2)
        for hour in range(30)
    ]
    rows = [
        (zone, ts, 20_000.0 + 250 * rng.randrange(9))
        for zone in (7, 8)
        for ts in timestamps
        if rng.random() < 0.8
    ]
    rows += [
        (7, rng.choice(timestamps), load)
        for load in (None, nan, inf, -inf, 0.0, -0.0, -1.0, 19_000.0, 9e4, 12_000.0)
    ]
    rows += [(7, "2014-01-02 00:00:00", 21_000.0 + revision) for revision in range(40)]
    # New York DST gaps and overlap, a leap day, ISO week 53, and range boundaries.
    edge_cases = [
        "2015-03-08 02:30:00",
        "2014-03-09 02:30:00",
        "2015-11-01 01:00:00",
        "2012-02-29 23:59:59",
    ]
    edge_cases += [
        "2010-01-01 00:00:00",
        "2010-01-01 00:00:01",
        "2010-08-01 00:00:00",
        "2015-01-01 00:00:00",
    ]
    rows += [(9, ts, 25_000.0) for ts in [*edge_cases, "1969-12-31 23:00:00"]]
    invalid = [
        None,
        "",
        "n/a",
        "2013-02-30 04:00:00",
        "2014-03-05 24:00:00",
        "2014-03-05T04:00:00",
        "2014-3-5 04:00:00",
    ]
    invalid += [
        " 2014-03-05 04:00:00",
        "2014-03-05 04:00:00\n",
        "2014-03-05 04:00:60",
        "0000-01-01 00:00:00",
    ]
    rows += [(10, ts, 30_000.0) for ts in invalid] + [
        (11, "2016-05-05 05:00:00", 22_000.0),
        (12, timestamps[0], None),
    ]
    return _add_row_ids(rows)


def _loans() -> list[tuple]:
    categories = ["a", "A", "a ", "", "nan", None]
    return _random_rows(
        150,
        ["train", "train", "train", "test", "extra", "other"],
        [None, nan, inf, 0.0, -0.0, -1.0, -12.0, 30_000.5, 60_000.0, 60_000.0, 8e12],
        [None, -inf, 0.0, 0.1, 0.2, 1.0],
        [None, -1, 0, 680, 700, 2**31 - 1],
        [None, nan, -1.0, 0.0, *range(1000, 9000, 250)],
        [None, 12.0, 12.0],
        categories,
        [None],
        ["x_y", "x"],
        ["Employed", "Employed", "É", "\U0001f600", "\uffee", None],
        categories,
        [
            "C3",
            "A",
            "Z12",
            "c3",
            "",
            None,
            " B2",
            "G007",
            "F99999999999",
            "\U0001f6005",
            "7",
        ],
        [0, 1, 1, 1, 2, None],
    )


def _loan_files() -> list[tuple]:
    numbers = [
        "1e3",
        "-.5",
        "5.",
        "+2",
        "NaN",
        "-INF",
        "1e999",
        " 1",
        "1d",
        "0x1p3",
        "Infinity",
        "+inf",
        "",
    ]
    ids = ["+5", "007", "9223372036854775807", "9223372036854775808", "1.0", ""]
    contents = [
        None,
        "",
        "\ufeff\r\n",
        "loan_id,gender",
        '\ufeff\n"gender",note,loan_id\r\n"a, ""b""",,1\r\n\r\n"",x,2\r\n c ,"""",2\r\n5" wide,x,3',
        'loan_id,gender\n1\n1,a,b\n2,"open\n3,"open""\n4,a\n4,a\n,a\n,\n',
        "loan_id,annual_income\n" + "".join(f"1,{text}\n" for text in numbers),
        "credit_score,loan_id,Loan_Amount\n2147483648,1,nan\n701.5,,2\n"
        + "".join(f"-3,{text},\n" for text in ids),
        "gender\na\n",
    ]
    return [
        (f"incoming/day {i}/a+b%20.csv", content) for i, content in enumerate(contents)
    ]


def _wellbeing() -> list[tuple]:
    numbers = [None, None, nan, inf, 0.0, -1e-8, 1.0, 5.0]
    strings = ["é", "e\u0301", "Z", "", "nan", "\U0001f600", "\uffee", None]
    labels = ["1", "0", "Yes", "No", "yes", " 1", "Unsure", None]
    origins = ["train", "train", "test", "extra"]
    return _random_rows(
        120,
        origins,
        strings,
        numbers,
        strings,
        strings,
        numbers,
        numbers,
        [None, nan],
        numbers,
        numbers,
        [None],
        numbers,
        labels,
    )


def _fertilizer() -> list[tuple]:
    numbers = [None, *range(20, 30), *range(20, 30), 500, -90]
    categories = ["Clay", "clay", "Loam ", "nan", None]
    origins = ["train", "train", "test"]
    labels = ["KPX", "kpx", "A b", None]
    rows = _random_rows(
        120,
        origins,
        numbers,
        [5],
        [None],
        categories,
        categories,
        numbers,
        numbers,
        numbers,
        labels,
    )
    return [*rows, (1, "test", 1, 1, 1, "Peat", "Hemp", 1, 1, 1, "Unseen")]


def _reviews() -> list[tuple]:
    texts = [
        None,
        "",
        " \u00a0\t\n",
        "!!! ?",
        "The food was excellent!",
        "Not very GOOD, but not bad!!!!!!",
        "GOOD",
        "good bad!",
        "never not slightly very good BUT bad but good",
        "don't, don’t 'good' rock'n'roll a''b 1 42 4x",
        "cafe\u0301 \u0301\u0301 not \U0001f600 good<br />bad",
        "Ada Lane met Ada, Lane and New Town walking baked oddly cats",
        'NA, "quoted", back\\slash\\", \r\nCRLF\nLF\rCR\ttab ',
        "NA",
        "good " * 512,
        "good " * 513,
    ]
    texts += texts[::-1]
    products = ["P1", "P1", "p1", "", None]
    scores = [5, 5, 1, None]
    rows = [
        (products[i % 5], f"U{i % 7}", "name", i, scores[i % 4], text)
        for i, text in enumerate(texts)
    ]
    return _add_row_ids([*rows, ("P2", None, None, None, 3, "bad")])


def _lexicon() -> list[tuple]:
    entries = {
        ("sentiment", "valence"): {
            "good": 1.9,
            "bad": -1.9,
            "excellent": 3.2,
            "never": -0.5,
            "42": 1.0,
        },
        ("sentiment", "booster"): {"very": 0.293, "slightly": -0.293},
        ("sentiment", "negator"): {"not": -0.74, "never": -0.74, "don't": -0.74},
        ("pos", "DT"): {"the": 9.0},
        ("pos", "NN"): {"good": 5.0, "food": 3.0},
        ("pos", "JJ"): {"good": 5.0, "food": 1.0},
        ("entity", "PERSON"): {"ada lane": 2.0, "new town": 1.0},
        ("entity", "GPE"): {"ada lane": 1.0, "new town": 1.0},
    }
    return [
        (term, kind, tag, weight)
        for (kind, tag), terms in entries.items()
        for term, weight in terms.items()
    ]


def _model_weights() -> list[tuple]:
    token_weights = {
        "good": [-0.5, 0.0, 0.5],
        "bad": [1.0, None],
        "!": [0.0, -0.25, 0.0, 9.0],
        "food": [],
    }
    unit_weights = np.random.default_rng(4).normal(0, 0.05, (12, 768)).tolist() + [
        [1.0, None, 0.5],
        [],
    ]
    backbone = [
        (f"u{i}", "backbone", weights) for i, weights in enumerate(unit_weights)
    ]
    return [
        (token, "sentiment", weights) for token, weights in token_weights.items()
    ] + backbone


def _network_outputs() -> list[tuple]:
    valid_logits = [
        [0.5, 0.5],
        [800.0, 799.0],
        [-0.0, 0.0],
        [-1.0, 2.0],
        [1.0],
        [0.0, 3.0, 3.0, -900.0, 1.0, 2.0, 2.5],
    ]
    logits = [
        None,
        [],
        [1.0, None],
        [nan, 1.0],
        [1.0, -inf],
        *valid_logits,
        *valid_logits,
    ]
    phases = ["train", "val", "val", "test"]
    classes = [None, -1, 0, 0, 0, 1, 1, 1, 3, 7]
    rows = _random_rows(
        600,
        [1, 1, 2, 3],
        ["xray", "card"],
        [1, 2, *range(4, 14)],
        phases,
        classes,
        logits,
    )
    return rows + rows[:60] * 3


def _corrupt_files(directory: str, extension: str, valid_content: bytes) -> list[tuple]:
    corrupt_contents = {
        "null": None,
        "empty": b"",
        "cut": valid_content[:-2],
        "stub": valid_content[:20],
    }
    files = [
        (f"{directory}/{name}.{extension}", content)
        for name, content in corrupt_contents.items()
    ]
    return [*files, (f"{directory}/a.txt", b"note")]


def _audio_files() -> list[tuple]:
    clip = encode_wav(make_sine_wave(440), 8000)
    paths = [
        "train_audio/wren/a.wav",
        "train_audio/wren/b.WAV",
        "train_audio/deep/Émeu bleu/c.wav",
        "train_audio/d.wav",
    ]
    paths += ["field_audio/2020/wren/e.wav", "x/field_audio/owl/f.wav", "loose.wav"]
    return [(path, clip) for path in paths] + _corrupt_files(
        "train_audio/owl", "wav", clip
    )


def _image_files(*classes: str) -> list[tuple]:
    directories = [
        f"{subset}/{name}"
        for subset in ("train", "train", "val", "valid", "test")
        for name in classes
    ]
    paths = [
        f"{directory}/{i}.bmp"
        for i, directory in enumerate(
            [*directories, "test/unseen", "train/too/deep", "train"]
        )
    ]
    files = [
        (path, encode_bmp(make_noise_image(i)))
        for i, path in enumerate([*paths, f"train/{classes[0]}/UPPER.BMP"])
    ]
    return files + _corrupt_files(f"test/{classes[0]}", "bmp", files[0][1])


def build_edge_case_tables() -> dict[str, list[tuple]]:
    """Return edge-case rows for every input table, keyed by table name."""
    return {
        "hourly_load": _hourly_load(),
        "loans": _loans(),
        "loan_files": _loan_files(),
        "wellbeing": _wellbeing(),
        "fertilizer": _fertilizer(),
        "reviews": _reviews(),
        "lexicon": _lexicon(),
        "model_weights": _model_weights(),
        "network_outputs": _network_outputs(),
        "audio_files": _audio_files(),
        "xray_files": _image_files("NORMAL", "PNEUMONIA"),
        "card_files": _image_files("ace of clubs", "Joker", "two of hearts"),
    }
