"""Generate a small test dataset of mostly edge-case rows. All data, including the corrupt records, is synthetic."""

import json
from datetime import timedelta
from pathlib import Path
from random import Random

from tests.support import (
    append_to_table,
    timestamp_at,
    make_bmp,
    make_change_event,
    make_gif,
    make_jpeg,
    make_jpeg_segment,
    make_png,
    make_change_record,
)

BODIES = [
    *(make_jpeg(width, 48) for width in range(1, 12)),
    make_jpeg(64, 48, pixels=b"a"),
    make_jpeg(64, 48, pixels=b"b"),
    make_jpeg(
        40000,
        2,
        before=make_jpeg_segment(0xE1, make_jpeg(8, 8)) + b"\xff\xff",
        marker=0xC2,
    ),
    make_jpeg(0, 5),
    make_jpeg()[:17],
    make_png(3, 4),
    make_png(-3, 4),
    make_gif(5, 6),
    make_bmp(7, -8),
    make_bmp(7, -(2**31)),
    b"",
    b"not an image",
]
SIZES = [0, 1, 1023, 1024, 1152, 1408, 1048575, 1024**4 + 1, 1024**5 - 1]
NAMES = [
    *(f"good_{number:08}.jpg" for number in range(1, 9)),
    *(f"defective_{number:08}.jpg" for number in range(1, 4)),
    *(
        "",
        ".jpg",
        "_a.jpg",
        "a.JPG",
        "a.jpg ",
        "a\n.jpg",
        "a.jpg\n",
        'q"%41\\[x]+.jpg',
        "Ａ.jpg",
        "🔍.jpg",
    ),
    *(
        "test/good/a.jpg",
        "sub/",
        "../../up.jpg",
        "two//slashes.jpg",
        "_$=a.jpg",
        "긴" * 120 + ".jpg",
        "a.gz",
    ),
]
SPLIT_CLASS_DIRS = [
    "train/good/",
    "train/defective/",
    "test/good/",
    "test/defective/",
] * 4 + ["val/good/", "train/", ""]
VERSION_SUFFIXES = [
    "1",
    "2",
    "3",
    "03",
    "4",
    "7",
    "9",
    "10",
    "0",
    "00",
    "9" * 18,
    "1" * 24,
    "2_old",
    "3_split_ver_12",
]
LOG_PATHS = [
    *(f"version_{number}/" for number in ("1", "1", "2", "4", "9", "0", "1" * 24)),
    *(
        None,
        "",
        "/",
        "//",
        "version_1",
        "/version_2/",
        "version_4//",
        "version_9/ ",
        "version_7\n",
        "Version_1/",
    ),
    *(
        "archive/version_1/",
        "version_1/train/good/",
        "../version_1/",
        "version__/",
        "%",
        'a"b\\',
        "버전_1/",
    ),
]
RAW_NAMES = [
    *(
        "7.jpg",
        "good (007).jpg",
        "a (2) (30).jpg",
        "x ( 5 ).jpg",
        "x ()6)).jpg",
        "x (8) .jpg",
        "x (9\n).jpg",
    ),
    *(
        f"x ({'9' * 18}).jpg",
        f"x ({'9' * 19}).jpg",
        "x (٣).jpg",
        "x (-1).jpg",
        "good (1) copy.jpg",
        ".jpg",
    ),
    *(
        "._good (3).jpg",
        "Ａ (4).jpg",
        "🔍 (4).jpg",
        "good (1).JPG",
        "old/good (1).jpg",
        "0.jpg",
        "",
    ),
]
# Payloads that are not valid change events, although some closely resemble one.
NON_EVENTS = [
    *(
        None,
        b"",
        b"null",
        b"[1,2]",
        b"{}",
        b"plain text",
        b"\xff\xfe",
        b'{"op":"t","source":{"lsn":8}}',
    ),
    make_change_event("c", 1, 999, "cut/")[:-1],
    make_change_event("c", 1, 999, "tail/") + b" x",
    make_change_event("c", 1, 999, "twice/") * 2,
    make_change_event("C", 1, 999, "case/"),
    make_change_event("c", 1, 999, "quotes/").replace(b'"', b"'"),
    make_change_event("c", 1, 999, "bytes/").replace(b"bytes", b"\xc3\x28"),
    make_change_event("c", 1, 999, "text/").replace(b'"lsn": 999', b'"lsn": "999"'),
    make_change_event("c", 1, 999, "fraction/").replace(b'"id": 1', b'"id": 1.5'),
    b"[" + make_change_event("c", 1, 999, "list/") + b"]",
    b'{"schema":{},"payload":' + make_change_event("c", 1, 999, "wrapped/") + b"}",
]


def _random_time(rng: Random):
    """Pick a timestamp from a small set so that ties are common. The set spans day and year boundaries."""
    return timestamp_at(
        rng.choice([0, 0.000001, 299, 300, 600.5, 86399.999999]),
        days=rng.choice([0, 1, 20, 31, 98]),
    )


def _generate_objects(rng: Random, prefix: str) -> list[tuple]:
    folders = [f"{prefix}{suffix}/" for suffix in VERSION_SUFFIXES] + [
        f"archive/{prefix}1/",
        f"x{prefix}5/",
        "/",
    ]
    keys = [
        rng.choice(folders) + rng.choice(SPLIT_CLASS_DIRS) + rng.choice(NAMES)
        for _ in range(260)
    ]
    keys += [f"{prefix}10/{rng.choice(SPLIT_CLASS_DIRS)}{name}" for name in NAMES]
    keys += [
        f"{folder}{split}/{split}.json"
        for folder in folders[:4]
        for split in ("train", "test")
    ]
    keys += ["root.jpg", f"{prefix}8", f"{prefix}6/", f"{prefix}10/"]
    bodies = ((key, rng.choice(BODIES)) for key in sorted(set(keys)))
    return [
        (
            key,
            rng.choice([len(body)] * 20 + SIZES),
            timestamp_at(days=99) if key == f"{prefix}10/" else _random_time(rng),
            body,
        )
        for key, body in bodies
    ]


def _generate_raw_files(rng: Random) -> list[tuple]:
    paths = [
        f"raw_data/{class_name}/{file_name}"
        for class_name in ("good", "defective", "Good")
        for file_name in RAW_NAMES
    ]
    paths += [
        f"raw_data/{class_name}/{class_name} ({n}).jpg"
        for class_name in ("good", "defective")
        for n in range(1, 24, 2)
    ]
    paths += ["good (1).jpg", "raw_data/good (1).jpg"]
    bodies = ((path, rng.choice([*BODIES, *[None] * 8])) for path in paths)
    return [(path, rng.choice(SIZES), _random_time(rng), body) for path, body in bodies]


def _generate_upload_attempts(rng: Random, keys: list[str]) -> list[tuple]:
    errors = [
        None,
        "",
        ": x",
        "Timeout: a",
        " timeout : b",
        "İO: c",
        "no colon",
        "Crash:\n: d",
    ]
    attempts = []
    for _ in range(200):
        started_at = _random_time(rng) + timedelta(
            seconds=rng.choice([0, 300, 300.000001, 901])
        )
        finished_at = rng.choice(
            [None, started_at, started_at + timedelta(seconds=rng.uniform(-1, 9))]
        )
        size = rng.choice([None, -5, *SIZES[:8]])
        succeeded = rng.random() < 0.5
        run_id = rng.choice([1, 1, 2, -3])
        key = rng.choice(keys)
        attempts.append(
            (run_id, key, size, started_at, finished_at, succeeded, rng.choice(errors))
        )
    return attempts + rng.sample(attempts, 30)


def _generate_change_records(rng: Random) -> list[tuple]:
    payloads = [
        make_change_event(
            rng.choice("cruud"),
            rng.randint(1, 20),
            rng.randint(1, 40),
            path,
            created_at=created_at,
        )
        for path in LOG_PATHS * 2
        for created_at in (None, int(timestamp_at().timestamp()) * 10**6)
    ]
    payloads += [
        *rng.sample(payloads, 15),
        *NON_EVENTS,
        make_change_event("u", 21, 50, "/version_2"),
    ]
    rng.shuffle(payloads)
    return [
        make_change_record(3 * n, payload, rng.randrange(3), _random_time(rng))
        for n, payload in enumerate(payloads)
    ]


def _generate_annotation_archive(rng: Random) -> list[tuple]:
    def make_entry(directory: str) -> dict:
        fields = {
            "FilePath": directory
            + rng.choice(["good/", "defective/", ""])
            + rng.choice(NAMES[-12:]),
            "label_value": rng.choice([1, 1, 0, 0, -1]),
            "Bucket": "serving",
            "Size": rng.choice(["1.0 KB"] * 9 + [None]),
            "LastModified": rng.choice(
                [
                    "2024-03-10-02:30",
                    "2024-02-30-10:00",
                    "2024-12-01-24:00",
                    "2024-1-1-1:1",
                ]
            ),
            "Dimensions": rng.choice(
                ["64 * 48", "007 * 1", "64*48", "1234567890 * 1", "1 * 2\n"]
            ),
        }
        return {name: value for name, value in fields.items() if rng.random() < 0.97}

    texts = {}
    for version in range(14):
        entries = [
            make_entry(f"v{version}/train/") for _ in range(rng.choice([0, 1, 2, 2, 9]))
        ]
        document = {
            "ver_Info": rng.choice([f"v{version}/", None]),
            "type": "train",
            "annotation": {"data": entries},
        }
        texts[f"v{version}/train/train.json"] = json.dumps(
            document, indent=version % 2 * 4, ensure_ascii=version < 7
        )
    valid_json = texts["v1/train/train.json"]
    malformed_texts = [
        "",
        "{}",
        "null",
        '{"annotation":{"data":null}}',
        valid_json[:-1],
        valid_json + "}",
        f"[{valid_json}]",
    ]
    texts |= {f"broken{index}.json": text for index, text in enumerate(malformed_texts)}
    return [(key, timestamp_at(), text) for key, text in texts.items()]


def _generate_ready_outbox(rng: Random, folder_log: list[tuple]) -> list[tuple]:
    messages = [("trigger_action", None), ("trigger_action", (None, None))]
    for _, path, created_at in rng.sample(folder_log, 30):
        local_time = (created_at or timestamp_at()) + timedelta(
            hours=9, seconds=rng.choice([-2, -1, 0, 5, 3600, 3601])
        )
        timestamp_str = rng.choice(
            [f"{local_time:%Y-%m-%d %H:%M:%S}"] * 6
            + ["2024-02-30 10:00:00", "2024-12-01 09:00:60", ""]
        )
        folder = path and rng.choice([path.rstrip("/")] * 5 + [path])
        messages.append(
            (
                rng.choice(["trigger_action"] * 7 + ["ping"]),
                (f"준비 {timestamp_str}", folder),
            )
        )
    return messages + rng.sample(messages, 5)


def write_edge_case_dataset(data_dir: Path, seed: int = 0) -> None:
    """Write every table with its rows in random order, split across two files."""
    rng = Random(seed)
    staged = _generate_objects(rng, "split_ver_")
    served = _generate_objects(rng, "version_")
    paths = [*rng.sample(LOG_PATHS * 2, 2 * len(LOG_PATHS)), "version_9/"]
    folder_log = [
        (n + n // 9, path, rng.choice([None, timestamp_at(), _random_time(rng)]))
        for n, path in enumerate(paths, 1)
    ]
    manifest_keys = [
        key for key, *_ in rng.sample(staged, 15) + rng.sample(served, 40)
    ] + [None, "v/train/test/x"]
    buckets = ["serving"] * 4 + ["staging", "Serving", None]
    missing_keys = [
        f"split_ver_5/{rng.choice(SPLIT_CLASS_DIRS)}{name}" for name in NAMES[:12] * 2
    ]
    tables = {
        "raw_files": _generate_raw_files(rng),
        "staged_objects": staged,
        "served_objects": served,
        "upload_attempts": _generate_upload_attempts(
            rng, [key for key, *_ in rng.sample(staged, 40)] + missing_keys
        ),
        "folder_log": folder_log,
        "change_records": _generate_change_records(rng),
        "manifest_rows": [
            (
                rng.choice(manifest_keys),
                rng.choice([1, 1, 0, -1, None]),
                rng.choice(buckets),
            )
            for _ in range(150)
        ],
        "annotation_archive": _generate_annotation_archive(rng),
        "ready_outbox": _generate_ready_outbox(rng, folder_log),
    }
    raw_listing_paths = [path for path, *_ in tables["raw_files"][5:]] + [
        "raw_data/good/removed since (1).jpg"
    ]
    tables["raw_listing"] = [
        (path, n * 7919 % 1009 * 2**32) for n, path in enumerate(raw_listing_paths)
    ]
    for name, table in tables.items():
        rng.shuffle(table)
        append_to_table(data_dir, name, table[::2])
        append_to_table(data_dir, name, table[1::2])
