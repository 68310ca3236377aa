"""Small synthetic tables covering edge cases. All names, times and malformed lines are generated for the tests."""

import csv
import io
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from functools import cache
from random import Random

from lapframe.racing.features import NETWORK_NUMERIC_FEATURES
from lapframe.schemas import SEASON_LAPS_SCHEMA

SEASONS = (2022, 2023, 2024, 2025)

# The emoji sorts after the fullwidth tilde by code point, but before it in UTF-16.
EDGE_CASE_STRINGS = (
    "",
    " pad ",
    "None",
    "0",
    'say "hi"',
    "a,b",
    "back\\",
    "\N{GRINNING FACE}",
    "\N{FULLWIDTH TILDE}",
)
RACES = ("Open 24 Hours", "Hill Cup", "hill cup", "#1 Sprint", "two\r\nlines", "")
DRIVERS = ("ACE", "BOB", "bob", "CAT", "DAN", "EVE", *EDGE_CASE_STRINGS)
TEAMS = (
    "Arrow",
    "ARROW",
    "Écurie",
    "E\N{COMBINING ACUTE ACCENT}curie",
    "Bolt",
    *EDGE_CASE_STRINGS,
)
COMPOUNDS = ("SOFT", "soft", "HARD", "MEDIUM", "", "0")
STATUSES = (
    "Finished",
    "Finished late",
    "+1 Lap",
    "Lapped",
    " Finished",
    "finished",
    "",
    'spun,\nthen "parked"',
)

_NUMERIC_STRINGS = (
    "3",
    "3.0",
    "+4",
    "2.5",
    "-1e1",
    ".5",
    "7.",
    "1e999",
    "3000000000",
    " 5",
    "1:31.204",
    "0x1p3",
    "1d",
    "inf",
)
_FIELD_VALUES = {
    "season": ("2022", "2022", "2022.0", "2023", "2022.5"),
    "race_name": ("Hill Cup", "Hill Cup", 'The "Long", Race'),
    "event_date": (
        *["2022-05-01"] * 6,
        "2022-05-08 00:00:00",
        "2022-02-30",
        "2022-5-1",
        "2022-05-01 00:00:01",
    ),
    "driver": ("ACE", "ACE", "BOB", " ACE"),
    "lap_number": ("1", "1", "2", "3.0", "x"),
    "status": STATUSES[:-1],
}
_VALUES_BY_TYPE = {
    "int": _NUMERIC_STRINGS,
    "double": _NUMERIC_STRINGS,
    "boolean": ("True", "False", "true", "1"),
    "string": TEAMS,
}


class _RandomSampler(Random):
    def maybe(self, value: object, null_probability: float = 0.1) -> object:
        return None if self.random() < null_probability else value

    def skewed(self, values: Sequence) -> object:
        """Sample with skew, returning the first value more than a third of the time."""
        return values[0] if self.random() < 1 / 3 else self.choice(values)


@cache
def odd_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate shuffled edge-case rows, keyed by table name."""
    rng = _RandomSampler(seed)
    races = [
        (2023, RACES[0]),
        *((season, name) for season in SEASONS for name in RACES[1:]),
    ]
    tables = {
        "race_schedule": _generate_schedule(rng, races[:-1]),
        "race_results": _generate_feed(
            rng, races[:-3] + races[-1:], 330, "source_order", _generate_result
        ),
        "qualifying_results": _generate_feed(
            rng, races[:3] + races[5:], 200, "source_order", _generate_qualifying_result
        ),
        "race_laps": _generate_feed(
            rng, races[:6] + races[7:], 900, "source_order", _generate_lap
        ),
        "weather_samples": _generate_feed(
            rng, races[:1] + races[3:], 120, "sample_id", _generate_weather_sample
        ),
        "season_file_lines": _generate_season_files(rng),
        "driver_races": _generate_driver_races(rng),
        "race_scenarios": _generate_scenarios(rng),
        **_generate_network_tables(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _generate_schedule(
    dice: _RandomSampler, races: list[tuple[int, str]]
) -> list[dict]:
    formats = ("conventional", "sprint", "Testing", None, "heats", "testing")
    return [
        {
            "season": season,
            "race_name": name,
            "event_date": None if index == 8 else date(season, 5, dice.randint(1, 3)),
            "circuit_name": dice.maybe(dice.choice(EDGE_CASE_STRINGS)),
            "country": dice.maybe("Farland"),
            "event_format": formats[index % len(formats)],
        }
        for index, (season, name) in enumerate(races)
    ]


def _generate_feed(
    dice: _RandomSampler,
    races: list[tuple[int, str]],
    count: int,
    id_col: str,
    make_fields: Callable,
) -> list[dict]:
    """Generate out-of-order records around a midnight cutoff, with duplicates and one heavily repeated record."""
    records = []
    for record_id in range(count):
        season, name = dice.skewed(races)
        received_at = datetime(2023, 6, 25) + timedelta(
            days=-9 if season == 2022 else dice.randint(-3, 2)
        )
        records.append(
            {
                id_col: record_id,
                "season": season,
                "race_name": name,
                "received_at": received_at,
                **make_fields(dice),
            }
        )
    hot_record = next(record for record in records if record["race_name"] == RACES[0])
    return records + dice.sample(records, count // 20) + [hot_record] * (count // 10)


def _generate_result(dice: _RandomSampler) -> dict:
    return {
        "driver": dice.maybe(dice.choice(DRIVERS)),
        "team": dice.maybe(dice.skewed(TEAMS)),
        "grid_position": dice.maybe(dice.randint(0, 6)),
        "finish_position": dice.maybe(dice.randint(1, 6)),
        "points_scored": dice.maybe(dice.randint(0, 99) / 10),
        "status": dice.maybe(dice.choice(STATUSES)),
    }


def _generate_qualifying_result(dice: _RandomSampler) -> dict:
    times = {
        name: dice.maybe(dice.randint(70_000, 80_000), 0.5)
        for name in ("q1_ms", "q2_ms", "q3_ms")
    }
    return {
        "driver": dice.maybe(dice.choice(DRIVERS)),
        "qualifying_position": dice.maybe(dice.randint(1, 9)),
        **times,
    }


def _generate_lap(dice: _RandomSampler) -> dict:
    return {
        "driver": dice.maybe(dice.skewed(DRIVERS)),
        "lap_number": dice.maybe(dice.randint(1, 5)),
        "session_time_ms": dice.maybe(dice.skewed(range(-5_000, 60_000, 500))),
        "lap_time_ms": dice.maybe(
            dice.skewed([*range(80_000, 90_000, 137), 1_300_000, 5])
        ),
        **{
            f"sector{sector}_ms": dice.maybe(dice.randint(20_000, 40_000))
            for sector in (1, 2, 3)
        },
        "tyre_compound": dice.maybe(dice.choice(COMPOUNDS), 0.3),
        "tyre_life": dice.maybe(float(dice.randint(1, 9))),
        "is_new_tyre": dice.maybe(dice.random() < 0.5),
        "pit_in_ms": dice.maybe(dice.randint(0, 60_000), 0.6),
        "pit_out_ms": dice.maybe(dice.randint(0, 60_000), 0.6),
        "track_status": dice.maybe(dice.choice(("1", "1", "1", "041", ""))),
    }


def _generate_weather_sample(dice: _RandomSampler) -> dict:
    measure_cols = (
        "air_temperature",
        "track_temperature",
        "humidity",
        "pressure",
        "wind_speed",
    )
    return {
        "session_time_ms": dice.maybe(
            dice.choice([*range(-9_000, 20_000, 2_000), 55_000, 10**15])
        ),
        **{name: dice.maybe(dice.randint(0, 400) / 10) for name in measure_cols},
        "rainfall": dice.maybe(dice.random() < 0.4, 0.3),
        "wind_direction": dice.maybe(dice.randrange(360)),
    }


def _generate_season_files(dice: _RandomSampler) -> list[dict]:
    columns = SEASON_LAPS_SCHEMA.names
    file_specs = {
        "raw/a/season_2022.csv": (columns, 90),
        "raw/a/season_2022_late.csv": (columns[::-1], 25),
        "raw/b c+d%20é/season_.csv": (
            ["speed, trap", *columns[:6], "Team", *columns[14:24]],
            25,
        ),
        "season_2023.csv": (columns[1:], 5),
        "raw/a/season_2026.csv": (columns, 0),
        "raw/a/season_2022.csv.bak": (columns, 3),
        "raw/a/Season_2022.csv": (columns, 3),
        "raw/season_old.csv/preseason_notes.csv": (columns, 3),
    }
    rows = []
    for path, (header, count) in file_specs.items():
        lines = [
            _format_csv_line(header),
            *(_generate_season_line(dice, header) for _ in range(count)),
        ]
        lines += lines[: min(count, 3)] + [""]
        rows += [
            {"file_path": path, "line_no": line_no, "line_text": line}
            for line_no, line in enumerate(lines, 1)
        ]
    return rows


def _generate_season_line(dice: _RandomSampler, header: list[str]) -> str:
    def generate_field(name: str) -> str:
        dtype = (
            SEASON_LAPS_SCHEMA[name].dataType.simpleString()
            if name in SEASON_LAPS_SCHEMA.names
            else "string"
        )
        if dice.random() < 0.07:
            return dice.choice(("", "nan", "NaN", "None"))
        return dice.choice(_FIELD_VALUES.get(name) or _VALUES_BY_TYPE[dtype])

    fields = [generate_field(name) for name in header]
    return _format_csv_line(
        dice.choice([*[fields] * 12, fields[:-4], fields[:2], [*fields, ""], []])
    )


def _format_csv_line(fields: list[str]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(fields)
    return buffer.getvalue()


def _generate_driver_races(dice: _RandomSampler) -> list[dict]:
    """Generate entries on a few dates per season, including one in the previous calendar year."""
    measure_cols = (
        "avg_lap_time",
        "std_lap_time",
        "best_lap_time",
        "avg_sector1",
        "avg_sector2",
        "avg_air_temp",
    )
    entries = {}
    for _ in range(420):
        season = dice.choice(SEASONS)
        event_date = dice.choice(
            [date(season, 5, 1), date(season, 6, 1), date(season - 1, 12, 30)]
        )
        key = {
            "season": season,
            "race_name": dice.skewed(RACES),
            "event_date": event_date,
            "driver": dice.skewed(DRIVERS),
        }
        grid_position = dice.randint(0, 12)
        has_results = key["driver"] != "EVE"
        entries[tuple(key.values())] = key | {
            "grid_position": dice.maybe(grid_position),
            "finish_position": (
                dice.maybe(grid_position + dice.choice([1, 1, 2, 3, 30]))
                if has_results
                else None
            ),
            "points": dice.maybe(dice.randint(0, 6) / 2) if has_results else None,
            "team": dice.maybe(
                dice.skewed(TEAMS if season < 2024 else (*TEAMS, "Newcomer"))
            ),
            **{
                name: dice.maybe(dice.uniform(20, 90), 0.05)
                for name in (*measure_cols, "avg_track_temp")
            },
            "main_compound": dice.maybe(dice.choice(COMPOUNDS)),
            "pit_stop_count": dice.randint(0, 4),
            "status": dice.maybe(dice.choice(STATUSES)),
            "avg_humidity": dice.maybe(dice.uniform(20, 90)),
            "rain_probability": 0.1,
        }
    return list(entries.values())


def _generate_scenarios(dice: _RandomSampler) -> list[dict]:
    return [
        {
            "scenario_id": scenario_id,
            "driver": dice.maybe(dice.skewed((*DRIVERS, "ROOKIE", "STRANGER")), 0.03),
            "team": dice.maybe(dice.choice((*TEAMS, "Startup", "Unheard Of")), 0.03),
            "grid_position": dice.maybe(dice.choice([*range(22), 1, 20]), 0.03),
            "rain_probability": dice.maybe(dice.randint(-1, 21) / 20, 0.03),
            "main_compound": dice.maybe(dice.choice(COMPOUNDS), 0.03),
            "avg_track_temp": dice.maybe(
                dice.choice([14.9, 60.1, *range(15, 61, 3)]), 0.03
            ),
        }
        for scenario_id in range(200)
    ]


def _generate_network_tables(dice: _RandomSampler) -> dict[str, list[dict]]:
    def generate_vector(length: int) -> list[float]:
        return [dice.uniform(-1, 1) for _ in range(length)]

    vocabularies = {
        "driver": [*DRIVERS[:-1], "ROOKIE"],
        "team": [*TEAMS[:-1], "Startup"],
        "race_name": RACES[:-1],
        "main_compound": COMPOUNDS[1:],
    }
    features = dice.sample(NETWORK_NUMERIC_FEATURES, len(NETWORK_NUMERIC_FEATURES))
    return {
        "network_embeddings": [
            {"category": category, "label": label, "embedding": generate_vector(12)}
            for category, labels in vocabularies.items()
            for label in labels
        ],
        "network_layers": [
            {
                "layer": layer,
                "unit": unit,
                "bias": dice.uniform(0, 3),
                "weights": generate_vector(input_dim),
            }
            for layer, input_dim, num_units in ((1, 60, 7), (2, 7, 5), (3, 5, 1))
            for unit in range(num_units)
        ],
        "network_scaler": [
            {
                "feature": name,
                "slot": index,
                "center": dice.uniform(0, 20),
                "spread": dice.uniform(3, 9),
            }
            for index, name in enumerate(features)
        ],
    }
