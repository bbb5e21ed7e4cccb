"""Small synthetic town datasets, each a complete set of input tables."""

import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from gridshare.functions.shapes import SHAPE
from gridshare.sources.schemas import INPUTS, SURVEY_CODES
from tests.plain_geometry import as_lists, box, box_ring, translate, polygon, wkb

ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    SHAPE: pa.list_(
        pa.list_(pa.list_(pa.struct({"x": pa.float64(), "y": pa.float64()})))
    ),
}
NEW_YEAR = datetime(2025, 1, 1, tzinfo=timezone.utc)


def write(base_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Append one Parquet part file to each table's directory."""
    for name, rows in tables.items():
        schema = pa.schema(
            {column: ARROW_TYPES[sql_type] for column, sql_type in INPUTS[name].items()}
        )
        path = base_dir / f"{name}.parquet"
        path.mkdir(parents=True, exist_ok=True)
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, path / f"part-{len(list(path.iterdir()))}.parquet")
    return str(base_dir)


def read(path: str, *columns: str) -> list[tuple]:
    """Read a Parquet table as row tuples, converting shapes to nested lists."""
    rows = pq.read_table(path, columns=list(columns) or None).to_pylist()
    return [
        tuple(
            as_lists(value) if name == "shape" else value for name, value in row.items()
        )
        for row in rows
    ]


def split_geoid(geoid: str) -> tuple[str, ...]:
    return geoid[:2], geoid[2:5], geoid[5:11], geoid[11:]


def edit(
    edit_id,
    objectid,
    op,
    hour,
    geometry=None,
    block_group="270530001001",
    delay_hours=1,
):
    """Build a change feed row; ``geometry`` is a shape or raw bytes."""
    event_time = NEW_YEAR + timedelta(hours=hour)
    payload = wkb(geometry) if isinstance(geometry, list) else geometry
    return (
        edit_id,
        objectid,
        op,
        event_time,
        event_time + timedelta(hours=delay_hours),
        payload,
        block_group,
        "office",
    )


def building(centre_x, area):
    """Build a rectangular footprint of the given area, 10 metres wide and centred on y=50, for ``tidy_town``."""
    return box(centre_x - 5, 50 - area / 20, centre_x + 5, 50 + area / 20)


def tidy_town() -> dict[str, list[tuple]]:
    """Build input tables for six square blocks in a row, small enough to verify by hand.

    Relies on the default land-use category mapping.
    """
    blocks = [
        f"27053000100{block}"
        for block in ("1000", "1001", "1002", "1003", "2000", "2001")
    ]
    census_counts = [(60, 30), (20, 20), (12, 6), (8, 0), (0, 0), (0, 0)]
    land_uses = [
        (0, 35, "Multifamily"),
        (35, 65, "Mixed Use Residential"),
        (65, 100, "Office"),
        (100, 150, "Farmstead"),
        (150, 200, "Golf Course"),
        (200, 250, "Agricultural"),
        (300, 600, "Undeveloped"),
    ]
    building_specs = [
        (20, 120),
        (50, 100),
        (80, 80),
        (120, 100),
        (170, 300),
        (220, 100),
        (280, 300),
    ]
    cells = {
        "H1": (0, 110),
        "H2": (110, 310),
        "H3": (310, 500),
        "H4": (500, 700),
        "H5": (700, 900),
    }

    def make_travel_matrix(pairs):
        return [
            (f"H{origin}", f"H{destination}", 10)
            for origin, destination in pairs.split()
        ]

    return {
        "survey_groups": [
            (*split_geoid(f"27053000100{n}"), None, homes)
            for n, homes in ((1, 40), (2, 10), (3, 7))
        ],
        "census_blocks": [
            (*split_geoid(geoid), *counts)
            for geoid, counts in zip(blocks, census_counts)
        ],
        "workplace_jobs": [
            (int(blocks[0]), 50, 20),
            (int(blocks[1]), 10, 5),
            (int(blocks[4]), 30, 15),
        ],
        "block_shapes": [
            (geoid, box(100 * n, 0, 100 * n + 100, 100))
            for n, geoid in enumerate(blocks)
        ],
        "land_use": [
            (n, box(west, 0, east, 100), label)
            for n, (west, east, label) in enumerate(land_uses)
        ],
        "footprints": [
            (n, building(*spec), "270530001001")
            for n, spec in enumerate(building_specs, 1)
        ],
        "hex_grid": [
            (name, box(west, 0, east, 100)) for name, (west, east) in cells.items()
        ],
        "matrix_car": make_travel_matrix("11 12 13 21 22 35"),
        "matrix_transit": make_travel_matrix("11 22 22 44"),
        "matrix_upgrade": make_travel_matrix("11 12 22"),
        "footprint_edits": [],
    }


# Footprints around the origin that cover the geometry edge cases.
EDGE_CASE_SHAPES = [
    None,
    [],
    box(-6, -4, 6, 4),
    box(-20, -10, 20, 10),
    polygon((0, -9), (-7, 0), (0, 9), (7, 0)),
    polygon((-9, -6), (9, -6), (9, 6), (4, 6), (4, -3), (-4, -3), (-4, 6), (-9, 6)),
    [[box_ring(-12, -12, 12, 12), box_ring(-8, -10, 9, 10)]],
    box(-14, -3, -8, 3) + box(2, -4, 12, 4),
    polygon((-8, -4), (8, 8), (8, -8), (-8, 4)),
    polygon((0, 0), (10, 0), (20, 0)),
    polygon((0, 0), (10, 10), (20, 20)),
]


def odd_town(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate random input tables containing dirty data.

    Shapes are placed on a coarse grid that straddles both axes, so points often fall on boundaries.
    """
    rng = random.Random(seed)

    def maybe_corrupt(value, *dirty_values):
        return rng.choice(dirty_values) if rng.random() < 0.15 else value

    def make_footprint():
        return translate(
            rng.choice(EDGE_CASE_SHAPES),
            25 * rng.randint(-13, 9),
            25 * rng.randint(-9, 8),
        )

    groups = [
        "270530001001",
        "270530001002",
        "270530002001",
        "271230001001",
        "271710001001",
        "010010001001",
    ]
    blocks = {
        f"{group}{y:03d}": (100 * x - 300, 100 * y - 200)
        for x, group in enumerate(groups)
        for y in range(4)
    }
    block_shapes = {
        geoid: box(x, y, x + 100, y + 100) for geoid, (x, y) in blocks.items()
    }
    block_shapes |= {
        "270530001001000": [
            [box_ring(-300, -200, -200, -100), box_ring(-275, -175, -225, -125)]
        ],
        "270530001001999": box(-275, -175, -225, -125),
        "270530001002001": None,
        "270530002001002": [],
    }
    del block_shapes["271230001001003"]
    categories = {
        "Homes": "Residential",
        "Works": "Job Site",
        "Lofts": "Both",
        "Fields": "None",
        "Undecided": None,
    }
    labels = [*categories, *categories, None, "", "homes", "Homes ", "Étang"]
    parcels = [
        (x, y)
        for x in range(-300, 200, 75)
        for y in range(-200, 150, 75)
        if rng.random() < 0.85
    ]
    hexagon = polygon((100, 0), (50, 75), (-50, 75), (-100, 0), (-50, -75), (50, -75))
    cells = {
        f"C{q}/{r}": translate(hexagon, 150 * q, 150 * r + 75 * (q % 2))
        for q in range(-2, 4)
        for r in range(-1, 3)
    }
    cells |= {"C0/0": None, "Twin": cells["C-1/0"], "Void": []}
    reported_groups = [*groups, None, "", "2705", "270530001001 "]

    def make_survey_row(group):
        values = {
            code: rng.randint(200, 400) if code.endswith("001e") else rng.randint(0, 70)
            for code in SURVEY_CODES
        }
        values["b19313_001e"] *= 10_000
        return *split_geoid(group), *(
            maybe_corrupt(value, None, value + 0.5, 0) for value in values.values()
        )

    def make_census_row(geoid):
        people = 0 if geoid.startswith(groups[2]) else rng.randint(20, 90)
        return (
            *split_geoid(geoid),
            maybe_corrupt(people, None, 0, people + 0.5),
            maybe_corrupt(people // 2, None),
        )

    def make_travel_matrix(num_rows):
        ids = [*cells, "c0/1", "Elsewhere"]
        return [
            (
                rng.choice(ids),
                rng.choice(ids),
                maybe_corrupt(rng.randint(1, 30), None, -1, 0, 95),
            )
            for _ in range(num_rows)
        ]

    def make_edit(edit_id):
        op = rng.choice(["insert", "update", "update", "delete", "Update"])
        shape = make_footprint()
        geometry = (
            None
            if op == "delete"
            else maybe_corrupt(shape, b"", wkb(box(0, 0, 1, 1))[:-3])
        )
        delay = rng.choice([0, 24, 25, 900])
        return edit(
            edit_id,
            rng.randint(100, 140),
            op,
            12 * rng.randint(0, 5),
            geometry,
            rng.choice(reported_groups),
            delay,
        )

    edits = [make_edit(edit_id) for edit_id in range(80)]
    zero_area_rows = [
        (900 + n, translate(EDGE_CASE_SHAPES[-1], 250, 10 + 30 * n), None)
        for n in range(2)
    ]
    return {
        "survey_groups": [
            *map(make_survey_row, [*groups[:3], *groups[4:], "270030009009"]),
            (*split_geoid("270030009008"), 3e9, 5, -666666666, -666666666, 4, 4),
        ],
        "census_blocks": [make_census_row(geoid) for geoid in blocks],
        "workplace_jobs": [
            (
                int(geoid),
                maybe_corrupt(rng.randint(90, 400), None),
                maybe_corrupt(rng.randint(0, 90), None),
            )
            for geoid in [*blocks, "270030009009000"]
            if rng.random() < 0.6
        ],
        "block_shapes": list(block_shapes.items()),
        "land_use": [
            (
                n,
                maybe_corrupt(
                    box(x, y, x + 75, y + 75),
                    None,
                    [],
                    polygon((x, y), (x + 150, y), (x, y + 150)),
                ),
                label,
            )
            for n, ((x, y), label) in enumerate(
                zip(parcels + parcels[:2], rng.choices(labels, k=99))
            )
        ],
        "landuse_categories": list(categories.items()),
        "footprints": [
            (n, make_footprint(), rng.choice(reported_groups)) for n in range(130)
        ]
        + zero_area_rows,
        "hex_grid": list(cells.items()),
        "matrix_car": make_travel_matrix(400),
        "matrix_transit": make_travel_matrix(90),
        "matrix_upgrade": make_travel_matrix(120),
        "footprint_edits": rng.sample(edits + edits[:15], 95),
    }
