"""Random synthetic input tables with deliberately corrupted data.

Values are drawn from very small pools, so name collisions, cycles, ties, duplicates and nulls are common.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta

from tests.support import make_stored_object

_EMPLOYEE_NAMES = [
    *(
        "Ann",
        "Bo",
        "Cy",
        "Di",
        "ann",
        " Bo",
        "An\tn",
        "Änn",
        "अनु",
        "😀",
        "￮",
        "Training",
    ),
    *(
        "",
        " ",
        "? ?",
        None,
        "Vacant",
        "Vacant (Ann)",
        "Vacant ()",
        "A/B",
        "A:B",
        "A-B_1",
        "Sheet1",
    ),
    *("A name that is longer than a label", "A name that is longer than a label too"),
]
_DESIGNATIONS = [
    *("MR", "mr", "Mr") * 2,
    *("ABM", "Abm") * 2,
    "RBM",
    "rbm",
    "Rbm",
    "SM",
    " MR",
    "SM ",
    None,
]
_POLICIES = ["per_rep", "per_rep_reconciled", "per_area", "area_worker"] * 3 + [
    None,
    "PER_AREA",
]
_EMP_IDS = [*map(str, range(1, 19)), "007", "E1", "e1", "0"]
_PLACES = ["North", "north", "", None]
_REGION_LISTS = [
    ["X", " X ", "Y"],
    ["Y", 3, None, ["Z"]],
    [],
    [""],
    "X, Y",
    '["X"',
    None,
]
_PRESCRIPTION_ENTRIES = [
    *("3|20", "1| 4", "2|7 ", "0|0") * 3,
    *(
        "-2|+8",
        "n/a|7",
        "3|",
        "|",
        "12",
        "",
        "1|2|3",
        "2.5|4",
        "2147483647|2147483648",
        "1\t|2",
    ),
    *(12, None, True, ["1|2"], {"rx": "1|2"}),
]
_MALFORMED_JSON = [
    None,
    "",
    "[]",
    "null",
    "none",
    '{"brand": "1|2"',
    '{"brand": "1|2"} x',
    "{'a': {}}",
]


def generate_messy_tables(seed: int, n_tenants: int = 40) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    tables: dict[str, list[dict]] = {
        name: []
        for name in (
            "tenant_config",
            "registry",
            "roster",
            "roster_files",
            "user_tests",
            "rx",
        )
    }
    for index, tenant_id in enumerate(
        ["007", "7", "a/b =%", *map("t{}".format, range(n_tenants - 3))]
    ):
        names = rng.sample(_EMPLOYEE_NAMES, rng.randint(3, 9))
        path, files = _random_roster_documents(rng, f"rosters/{index}", names)
        if rng.random() < 0.95:
            tables["tenant_config"].append(_random_tenant_config(rng, tenant_id, path))
        tables["registry"] += [{"tenant_id": tenant_id}] * rng.choice(
            [0, 1, 1, 1, 1, 1, 2, 2]
        )
        tables["roster_files"] += files
        tables["roster"] += _random_stored_roster(rng, tenant_id, names)
        tests = [
            _random_test_record(rng, tenant_id)
            for _ in range(rng.choice([0, 80, 160, 240]))
        ]
        forms = [_random_form(rng, tenant_id) for _ in range(40)]
        cloned_tests = [
            {**test, "test_id": f"p{n}"}
            for test in tests[:3]
            for n in range(rng.randint(2, 6))
        ]
        tables["user_tests"] += tests + tests[:10] + cloned_tests
        tables["rx"] += forms + forms[:4]
    for rows in tables.values():
        rng.shuffle(rows)
    return tables | {"roster_uploads": _uploads(rng, tables["roster_files"])}


def _uploads(rng: random.Random, files: list[dict]) -> list[dict]:
    """Generate each object's upload history from sampled bodies. Timestamps may tie with its current version."""
    datetime_parts = [(3, 30), (5, 1), (5, 31, 23), (6, 3), (6, 3, 9), (6, 8), (7, 8)]
    timestamps = [datetime(2025, *parts) for parts in datetime_parts]
    return [
        {
            **file,
            "body": rng.choice([file, *rng.sample(files, 2)])["body"],
            "updated_ts": updated_ts,
        }
        for file in files
        for updated_ts in rng.sample(
            sorted({*timestamps, file["updated_ts"]}), rng.randint(0, 3)
        )
    ]


def _random_tenant_config(rng: random.Random, tenant_id: str, path: str) -> dict:
    path_template = rng.choice(["{}"] * 12 + [" '{}'\t", "'\"{}\"'", "\"'{}'\"", None])
    return {
        "tenant_id": tenant_id,
        "tenant_name": rng.choice(["Acme, Ltd.", "A/B", None]),
        "roster_path": path_template and path_template.format(path),
        "product_key": rng.choice(
            ["brand"] * 4 + [" brand\t", "Brand", "a.b", " ", None]
        ),
        "policy": rng.choice(_POLICIES),
    }


def _random_attributes(rng: random.Random, names: list) -> dict:
    designation = rng.choice(_DESIGNATIONS)
    entry = {
        column: rng.choice(names)
        for column in ("mr_name", "abm_name", "rbm_name", "sm_name")
    }
    if designation and f"{designation.lower()}_name" in entry and rng.random() < 0.8:
        entry[f"{designation.lower()}_name"] = entry["mr_name"]
    locations = {
        column: rng.choice(_PLACES) for column in ("state", "city", "mr_region")
    }
    return {
        **entry,
        **locations,
        "mr_designation": designation,
        "region_list": rng.choice(_REGION_LISTS),
    }


def _random_stored_roster(
    rng: random.Random, tenant_id: str, names: list
) -> list[dict]:
    rows = []
    for emp_id in rng.sample(_EMP_IDS, rng.choice([0, 1, 8, 15, 22, 22, 22, 22])):
        row = {
            "tenant_id": tenant_id,
            "emp_id": emp_id,
            **_random_attributes(rng, names),
        }
        if isinstance(row["region_list"], list):
            row["region_list"] = json.dumps(row["region_list"])
        rows.append(
            {**row, "hq": row["mr_region"], "extra": rng.choice([None, '{"level": 2}'])}
        )
    return rows


def _random_roster_documents(
    rng: random.Random, stem: str, names: list
) -> tuple[str, list[dict]]:
    def make_entry_json() -> str:
        attributes = {
            name: value
            for name, value in _random_attributes(rng, names).items()
            if rng.random() < 0.97
        }
        level = rng.choice(
            [2, "2", 1.5, True, None, {"a": [1, 'say "x"']}, "line\nbreak"]
        )
        members = [
            *attributes.items(),
            *rng.choice([[], [("level", level)], [("city", 7)]]),
        ]
        return (
            "{"
            + ", ".join(
                f"{json.dumps(name)}: {json.dumps(value)}" for name, value in members
            )
            + "}"
        )

    def make_body() -> str | None:
        if rng.random() < 0.1:
            return rng.choice(
                [*_MALFORMED_JSON, '{"1": 2}', '{"1": null}', "{}", "{}", '{"1": {}}']
            )
        return (
            "{"
            + ",\n".join(
                f'"{emp_id}": {make_entry_json()}'
                for emp_id in rng.choices(_EMP_IDS, k=20)
            )
            + "}"
        )

    is_directory = rng.random() < 0.3
    suffixes = (
        ["/b.json", "/a/_c.json", "/d.JSON", ".json"]
        if is_directory
        else [".json", ".json.bak"]
    )
    files = [
        make_stored_object(stem + suffix, make_body(), rng.randint(1, 28))
        for suffix in suffixes
    ]
    return stem + ("/" if is_directory else ".json"), files


def _random_event_metadata(rng: random.Random) -> dict:
    day = rng.choice(
        [datetime(2025, 6, day) for day in (1, 2, 2, 3, 9, 10, 15, 16, 23, 24, 30)]
        + [
            datetime(2025, 3, 9),
            datetime(2025, 4, 30),
            datetime(2025, 5, 31),
            datetime(2020, 1, 1),
        ]
    )
    camp_ts = day + timedelta(
        minutes=rng.choice([0, 0, 20, 80, 140, 141, 150, 202, 1400])
    )
    synced_ts = camp_ts + timedelta(hours=rng.choice([-1, 0.5, 3, 24 * 8, 24 * 40]))
    return {
        "camp_ts": camp_ts if rng.random() < 0.97 else None,
        "synced_ts": synced_ts if rng.random() < 0.95 and day.year > 2020 else None,
        "is_deleted": rng.choice([0] * 15 + [1, None]),
        "o_id": rng.choice(["demo", "demo", "o1", "o2", "O2", None]),
    }


def _random_test_record(rng: random.Random, tenant_id: str) -> dict:
    is_regular = rng.random() < 0.6
    return {
        "tenant_id": tenant_id,
        "emp_id": rng.choice(
            _EMP_IDS[:3] if is_regular else [*_EMP_IDS, " 07", "00", "x", None]
        ),
        "doctor_id": rng.choice(
            ["D9", "D10"] if is_regular else [*map(str, range(25)), "", None]
        ),
        "doctor_name": (
            "Dr. A"
            if is_regular
            else rng.choice(["dr  a", "B", "Dr b", "Dr.", "dr", None])
        ),
        "test_id": rng.choice([*map(str, range(60)), None]),
        "status_code": rng.choice([200] * 15 + [500, None]),
        **_random_event_metadata(rng),
    }


def _random_form(rng: random.Random, tenant_id: str) -> dict:
    products = rng.choices(
        ["brand", "brand", "brand", "Brand", "a.b"], k=rng.randint(0, 3)
    )
    members = ", ".join(
        f'"{product}": {json.dumps(rng.choice(_PRESCRIPTION_ENTRIES))}'
        for product in products
    )
    prescriptions_json = (
        rng.choice(_MALFORMED_JSON) if rng.random() < 0.1 else f"{{{members}}}"
    )
    return {
        "tenant_id": tenant_id,
        "prescriptions": prescriptions_json,
        **_random_event_metadata(rng),
    }
