"""Small test tables covering edge cases. All data is synthetic, including the malformed text."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta
from math import inf, nan
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

PERSONAS = [
    [0.75, 0.625, 4.0, 170.0, 80.0],
    [0.5, 0.5, 2.0, 110.0, 20.0],
    [0.75, 0.625, 4.0, 170.0, 30.0],
    [0.25, 0.75, 6.0, 280.0, 120.0],
    [-1.0, -1.0, -1.0, -900.0, -900.0],
    [0.75, 1.0, 5.0, 230.0, 170.0],
    [0.5, 0.5, 2.0, 110.0, 20.0],
]
EQUIDISTANT_POINT = [0.75, 0.625, 4, 170, 55]
NEW_YEAR = datetime(2025, 1, 1, tzinfo=UTC)

EDGE_CASE_CSV_LINES = [
    "",
    ",,,",
    "   ",
    "# sheet 2",
    "0.5",
    "0.5,0.62",
    "0.5,,3,100,20,1,0,0",
    ",0.5,3,100,20,1,0,0",
    '0.5,"0.7",3,100,20,1,0,0',
    "0.5,NaN,3,100,20,1,0,0",
    "0.5,0.7,Infinity,100,20,1,0,0",
    "0.5,1e999,3,100,20,1,0,0",
    "0.5,0.7d,3,100,20,1,0,0",
    "0.5,0x1p1,3,100,20,1,0,0",
    "0.5,\t0.7,3,100,20,1,0,0",
    "0.5,0.7,3,100,20,7%,0,sí",
    "0.5,٣,3,100,20,1,0,0",
    "0.5,1.2.3,3,1 0,20,1,0,0",
    "0,5;0,7;3;100;20;1;0;0",
    " 0.5 ,+.75,3.,1.0E2,2e1,-1,0,0,,,",
    "0.5,0.5,3,100,20,1,0,0,4,5",
    "0.5,5e-1,3,100,20,1,0,0,4,junk",
    "0.4;0.5|" * 3000,
]
EDGE_CASE_SCALAR_LINES = [
    "",
    ",,",
    "0.5",
    "0.5,NaN",
    "0.5,1e39",
    " 0.5 , 5e-1,0.75,,",
    "0.5,0.4,x",
    "0.5,,0.4",
    "0.50,0.1",
]
EDGE_CASE_VECTOR_LINES = [
    "",
    '"(1,1,1,1,1)"',
    '"(1,1,1,1,1)","(1e0,+2,3.,.5,-4)"',
    '"(1,1,1,1,1)","(1,2,3,4)"',
    '"(1,1,1,1,1)","(1,2,3,4,5,6)"',
    '"(1,1,1,1,1)","(1,2,3,4,5,)"',
    '"(1,1,1,1,1)","(1, 2,3,4,5)"',
    '"(1,1,1,1,1)","(1,NaN,3,4,5)"',
    '"(1,1,1,1,1)","(1,1e999,3,4,5)"',
    '"(1,1,1,1,1)","(1,2,3,4,5)",',
    '"(1,1,1,1,1)""(1,2,3,4,5)"',
    '"(1,1,1,1,1)","(1,2,3',
    '"()"',
]

LONG = pa.int64()
INT = pa.int32()
DOUBLE = pa.float64()
TEXT = pa.string()
FLAG = pa.bool_()
TIMESTAMP = pa.timestamp("us", "UTC")
MEASURE_TYPES = {
    "morale": DOUBLE,
    "rating": DOUBLE,
    "projects": INT,
    "workload": INT,
    "tenure": INT,
}
GROUPING_TYPES = {"line_id": LONG, "grouping_id": LONG, "revision": INT, "line": TEXT}
COLUMN_TYPES = {
    "export_lines": {
        "line_id": LONG,
        "employer_id": LONG,
        "file_name": TEXT,
        "landed_at": TIMESTAMP,
        "line": TEXT,
    },
    "staff": {"employee_id": LONG, "employer_id": LONG, "department": TEXT}
    | MEASURE_TYPES
    | {"pay": DOUBLE, "fte": DOUBLE, "resigned": FLAG, "remark": TEXT},
    "reviews": {"review_id": LONG, "employee_id": LONG, "employer_id": LONG}
    | {"reviewed_at": TIMESTAMP, "entered_at": TIMESTAMP, "erased": FLAG}
    | MEASURE_TYPES,
    "skill_vectors": {"employee_id": LONG, "skills": pa.list_(DOUBLE)},
    "scalar_groupings": GROUPING_TYPES,
    "vector_groupings": GROUPING_TYPES,
    "centroid_sets": {
        "centroid_id": LONG,
        "set_name": TEXT,
        "coords": pa.list_(DOUBLE),
    },
    "employers": {
        "employer_id": LONG,
        "employer_name": TEXT,
        "sector": TEXT,
        "wanted_k": INT,
    },
    "customer": {"c_custkey": LONG, "c_acctbal": DOUBLE},
    "lineitem": {
        "l_quantity": DOUBLE,
        "l_extendedprice": DOUBLE,
        "l_discount": DOUBLE,
        "l_tax": DOUBLE,
    },
    "embeddings": {"vec_id": LONG, "embedding": pa.list_(pa.float32())},
}


def write_table(
    output_dir: Path, name: str, rows: list[tuple], n_files: int = 1
) -> None:
    schema = pa.schema(COLUMN_TYPES[name])
    (output_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
    for i in range(n_files):
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows[i::n_files]],
            schema,
        )
        pq.write_table(table, output_dir / f"{name}.parquet" / f"part-{i}.parquet")


def write_tables(
    output_dir: Path, max_rows: int | None = None, n_files: int = 2
) -> None:
    """Write all test tables. All but ``centroid_sets`` and ``employers`` are shuffled and use ``max_rows`` and ``n_files``."""
    random = Random(7)
    profiles = [[random.uniform(2, 8) for _ in range(32)] for _ in range(6)]
    scalable_tables = {
        "export_lines": _generate_export_lines(random),
        "staff": _generate_staff(random),
        "reviews": _generate_reviews(random),
        "skill_vectors": _generate_vectors(random, profiles, 160),
        "scalar_groupings": _generate_groupings(
            random, _generate_scalar_line, EDGE_CASE_SCALAR_LINES
        ),
        "vector_groupings": _generate_groupings(
            random, _generate_vector_line, EDGE_CASE_VECTOR_LINES
        ),
        "customer": [
            (key, _corrupt_value(random, round(random.uniform(-999, 9999), 2)))
            for key in range(100)
        ],
        "lineitem": [_generate_line_item(random) for _ in range(200)] * 2,
        "embeddings": _generate_vectors(
            random, [profile * 2 for profile in profiles], 80
        ),
    }
    for name, rows in scalable_tables.items():
        write_table(
            output_dir, name, random.sample(rows, len(rows))[:max_rows], n_files
        )

    centroid_sets = {
        "rating_bands": [[0.625], [0.375], [0.875], [0.875], [5.0]],
        "personas": PERSONAS,
        "personas_revised": [
            PERSONAS[1],
            PERSONAS[5],
            [0.625, 0.625, 4.0, 160.0, 54.0],
            PERSONAS[3],
        ],
        "skill_codebook": [
            _add_gaussian_noise(random, profile, 1) for profile in profiles * 8
        ]
        + [profiles[0]] * 2
        + [[99.0] * 32],
    }
    centroid_rows = [
        (name, coords)
        for name, centroids in centroid_sets.items()
        for coords in centroids
    ]
    write_table(
        output_dir,
        "centroid_sets",
        [(id_, *row) for id_, row in enumerate(centroid_rows, 1)][::-1],
    )
    employer_configs = [
        ("retail", 3),
        ("retail", 1),
        (None, None),
        ("care", 0),
        ("unknown", 5),
        ("care", -1),
        ("care", 2),
    ]
    write_table(
        output_dir,
        "employers",
        [
            (id_, f"Employer {id_}", *config)
            for id_, config in enumerate(employer_configs, 1)
        ],
    )


def _corrupt_value(random: Random, value: float) -> float | None:
    if random.random() > 0.02:
        return value
    return random.choice([None, nan, inf, -inf]) if isinstance(value, float) else None


def _generate_measures(random: Random) -> list:
    if random.random() < 0.05:
        return EQUIDISTANT_POINT
    *_, projects, workload, tenure = PERSONAS[random.choice([0, 1, 1, 2, 3, 5])]
    scores = [random.randint(0, 100) / 100 for _ in range(2)]
    workload_and_tenure = [
        int(random.gauss(workload, 12)),
        int(random.gauss(tenure, 9)),
    ]
    return [*scores, int(projects) + random.randint(-1, 1), *workload_and_tenure]


def _add_gaussian_noise(
    random: Random, centre: list[float], digits: int
) -> list[float]:
    return [round(random.gauss(value, 0.5), digits) for value in centre]


def _generate_export_lines(random: Random) -> list[tuple]:
    def generate_valid_lines(width: int, count: int) -> list[str]:
        rows = (
            [
                *_generate_measures(random),
                *(random.randint(0, upper) for upper in (9, 1, 1, 5)),
            ]
            for _ in range(count)
        )
        return [",".join(map(str, row[:width])) for row in rows]

    files = [
        (
            1,
            [
                "morale,rating,projects",
                *generate_valid_lines(8, 200),
                *EDGE_CASE_CSV_LINES,
            ],
        ),
        (1, generate_valid_lines(8, 15) * 2),
        (2, generate_valid_lines(7, 21)),
        (3, ["", *generate_valid_lines(9, 10), *generate_valid_lines(8, 3)]),
        (4, generate_valid_lines(8, 9)),
        (5, generate_valid_lines(8, 2)),
        (6, ["no numbers at all"]),
        (99, generate_valid_lines(8, 4)),
    ]
    rows = [
        (
            employer_id,
            f"e{employer_id}/{i}.csv",
            NEW_YEAR + timedelta(days=40 * i),
            line,
        )
        for i, (employer_id, lines) in enumerate(files)
        for line in lines
    ]
    return [(3 * i - 10, *row) for i, row in enumerate(rows)]


def _generate_staff(random: Random) -> list[tuple]:
    rows = [
        (
            employee_id,
            random.choice([1, 1, 1, 2, 3, 4, 5, 99]),
            random.choice(["sales", "Sales", " sales", "café", "café", "", None]),
            *(_corrupt_value(random, value) for value in _generate_measures(random)),
            _corrupt_value(
                random,
                random.choice(
                    [0.0, -1.0, 50_000.0, *(round(random.uniform(2e4, 2e5), 2),) * 7]
                ),
            ),
            _corrupt_value(random, random.choice([1.0, 1.0, 0.8, 0.5, 0.0, -1.0])),
            random.choice([True, False, False, None]),
            random.choice([None, 'said "no",\nthen left']),
        )
        for employee_id in range(-20, 380)
    ]
    extreme_row = (2**63 - 1, 2, "sales", 5e-4, 2e-5, 3, 150, 40, 1e9, 1e-9, None, "")
    return [*rows, extreme_row, (999, 1, *[None] * 10)]


def _generate_reviews(random: Random) -> list[tuple]:
    delays = [timedelta(days=days) for days in (0, 1, 2, 3, 14, 40, -1)] + [
        timedelta(days=14, microseconds=1)
    ]
    rows = []
    for review_id in random.sample(range(1000), 300):
        entered_at = NEW_YEAR + timedelta(
            days=random.choice([0, 30, 31, 89, 200, 364]),
            hours=random.choice([0, 0, 23]),
        )
        reviewed_at = (
            None if random.random() < 0.05 else entered_at - random.choice(delays)
        )
        employee_id = 7 if random.random() < 1 / 3 else random.randint(350, 400)
        measures = (
            _corrupt_value(random, value) for value in _generate_measures(random)
        )
        rows.append(
            (
                review_id,
                employee_id,
                1,
                reviewed_at,
                entered_at,
                random.random() < 0.1,
                *measures,
            )
        )
    historical_timestamps = (
        datetime(1582, 10, 10, tzinfo=UTC),
        datetime(1969, 12, 31, tzinfo=UTC),
    )
    rows.append((-1, 7, 1, *historical_timestamps, False, *EQUIDISTANT_POINT))
    return rows + random.sample(rows, 30) + [rows[0]] * 20


def _generate_vectors(
    random: Random, profiles: list[list[float]], count: int
) -> list[tuple]:
    valid = [
        _add_gaussian_noise(random, random.choice(profiles), 4) for _ in range(count)
    ]
    corrupted = [[invalid_value, *valid[0][1:]] for invalid_value in (None, nan, inf)]
    edge_cases = [
        None,
        [],
        valid[0][:24],
        valid[0] + [1.0, 2.0],
        [0.0] * len(valid[0]),
        *corrupted,
        *[valid[1]] * 5,
    ]
    return [(3 * i, vector) for i, vector in enumerate(edge_cases + valid)]


def _generate_scalar_line(random: Random, n_members: int) -> str:
    return ",".join(
        map(
            str,
            [
                random.randint(1, 4) / 4,
                *(random.randint(0, 40) / 40 for _ in range(n_members)),
            ],
        )
    )


def _generate_vector_line(random: Random, n_members: int) -> str:
    points = [
        random.choice(PERSONAS),
        *(_generate_measures(random) for _ in range(n_members)),
    ]
    return ",".join('"(' + ",".join(map(str, point)) + ')"' for point in points)


def _generate_groupings(
    random: Random, make_line, edge_case_lines: list[str]
) -> list[tuple]:
    revision_keys = [(1, 1), (1, 2), (1, 3), (2, 1), (2, 3), (3, 1), (3, 2)]
    rows = [
        (*key, make_line(random, random.choice([0, 5, 20])))
        for key in revision_keys
        for _ in range(3)
    ]
    rows += [(4, revision, line) for revision in (1, 2) for line in edge_case_lines]
    rows += [rows[0], (5, 1, make_line(random, 3000)), (5, 2, "junk")]
    return [(i, *row) for i, row in enumerate(rows)]


def _generate_line_item(random: Random) -> tuple:
    values = (
        random.randint(1, 50),
        random.uniform(900, 1e5),
        random.randint(0, 10) / 100,
        random.randint(0, 8) / 100,
    )
    return tuple(_corrupt_value(random, round(float(value), 2)) for value in values)
