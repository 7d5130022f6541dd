"""Generate small random input tables that satisfy only the minimal data contract.

All names and pages are synthetic. Duplicate keys are common, and the data is skewed: one driver,
race, series and team each account for about a third of the rows. Rows for the same race may have
conflicting values in any column.
"""

import csv
import html
import io
import random
from datetime import UTC, date, datetime, timedelta

from raceform.schemas import SCHEMAS

EDGE_CASE_NAMES = [
    "",
    " ",
    "ann lee",
    " Ann Lee",
    "Ann\xa0Lee\t",
    "ANN  LEE",
    "Zoe\u0308",
    "Zo\xeb",
]
EDGE_CASE_NAMES += [
    "\U0001f3c1 Flag",
    "\uff32\uff34",
    'O"Neil, Jr.',
    "Back\\slash",
    "Two\r\nLines",
]
NAMES = ["Ann Lee", *EDGE_CASE_NAMES, *(f"Driver {n}" for n in range(50))]
TEAMS = ["Red", "Red", "Red", "Blue", "red ", "Green & Co", "", "Unknown Team"]
TRACKS = ["Oval", " Oval", "oval", "Mile", "Long", "Short", ""]
STATUSES = ["Running"] * 6 + ["Engine", "ACCIDENT (lap 3)", "dnf", "Brakes", ""]
BAD_DATES = [
    "2023-02-30",
    "05/12/2024",
    "TBA",
    "",
    "2024-1-05",
    "2024-01-05\n",
    " 2024-01-05",
]
N_RACES = 70


def messy_tables(seed: int, n_results: int = 1500) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def with_probability(value, default=None, probability=0.05):
        return value if rng.random() < probability else default

    def maybe_null(value):
        return with_probability(None, value)

    def make_race_keys(min_id=1, max_id=N_RACES):
        sked_id = with_probability(min_id + 2, rng.randint(min_id, max_id), 1 / 3)
        return {
            "sked_id": sked_id,
            "series_id": with_probability(rng.randint(1, 4), 1 + sked_id % 3),
            "season": with_probability(2021, 2021 + sked_id // 20),
            "season_race_num": with_probability(rng.randint(1, 40), 1 + sked_id % 20),
        }

    def make_race_attributes(sked_id):
        offset_days = with_probability(rng.randint(-99, 99), 0, 0.2)
        race_date = date(2021, 1, 1) + timedelta(sked_id // 2 * 36 + offset_days)
        return {
            "race_date_text": maybe_null(race_date.strftime("%d %B")),
            "race_date": maybe_null(
                with_probability(rng.choice(BAD_DATES), race_date.isoformat())
            ),
            "track": maybe_null(rng.choice(TRACKS)),
            "race_name_raw": maybe_null(with_probability('#1 "Big"\n500\r', "Big 500")),
            "race_name": maybe_null(with_probability("", "500")),
            "track_type": maybe_null("road"),
        }

    def make_driver_name():
        return with_probability("Guest Driver", rng.choice(NAMES), 1 / 3)

    def make_driver_id(driver):
        return maybe_null(
            with_probability(
                f"old-{rng.randint(1, 40)}", driver.lower().replace(" ", "_"), 0.02
            )
        )

    def make_load_timestamp(sked_id):
        delay_hours = with_probability(
            rng.randint(-99, 999) * 24, rng.randint(0, 72), 0.3
        )
        hours = sked_id // 2 * 36 * 24 + delay_hours
        return datetime(2021, 1, 1, tzinfo=UTC) + timedelta(
            hours=hours, microseconds=with_probability(-1, 0)
        )

    def make_entry(race_keys):
        driver = make_driver_name()
        return {
            **race_keys,
            **make_race_attributes(race_keys["sked_id"]),
            "driver": maybe_null(driver),
            "driver_id": make_driver_id(driver),
            "team": maybe_null(rng.choice(TEAMS)),
            "make": maybe_null(rng.choice("XY")),
            "car_number": maybe_null(rng.choice(["5", "05", ""])),
            "loaded_at": make_load_timestamp(race_keys["sked_id"]),
        }

    def make_result():
        return {
            **make_entry(make_race_keys()),
            "start_pos": maybe_null(float(rng.randint(0, 42))),
            "finish_pos": maybe_null(
                with_probability(rng.choice([0, -1, 10.5]), float(rng.randint(1, 25)))
            ),
            "pts": maybe_null(float(rng.randint(-2, 5))),
            "led": maybe_null(float(rng.randint(0, 9))),
            "status": maybe_null(rng.choice(STATUSES)),
            "source_name": maybe_null(rng.choice(["feed", "Feed", ""])),
        }

    def make_qualifying_lap():
        speed = maybe_null(150.0 + rng.randint(0, 20))
        return {
            "sked_id": make_race_keys(1, 80)["sked_id"],
            "driver_id": make_driver_id(make_driver_name()),
            "qual_speed": speed,
        }

    def make_result_page():
        race_keys = make_race_keys(60, 76)
        rows = "".join(
            f"<tr><td>{html.escape(make_driver_name())}<td>{rng.randint(1, 20)}<td>{rng.choice(['5', '05'])}"
            for _ in range(rng.randint(0, 6))
        )
        heading = f"Race {with_probability(99, race_keys['season_race_num'], 0.2)} of {race_keys['season']}"
        body = f"<h1>{heading}</h1><table><tr><th>Driver<th>Finish<th>Car{rows}</table>"
        return {
            **race_keys,
            "source_url": "saved",
            "html": maybe_null(with_probability("", body)),
        }

    def make_roster_csv():
        buffer = io.StringIO()
        entries = [[rng.choice(TEAMS), make_driver_name()] for _ in range(3)]
        csv.writer(buffer).writerows([["Team", "Driver"], *entries])
        return with_probability(None, buffer.getvalue(), 0.5)

    def make_matchup_request():
        names = {
            f"driver_{side}": maybe_null(
                with_probability(make_driver_name().upper(), make_driver_name(), 0.3)
            )
            for side in "ab"
        }
        return {
            key: maybe_null(value) for key, value in make_race_keys().items()
        } | names

    def make_facts(table_name, n_rows, make_keys):
        samples_by_type = {
            "string": ["a", ""],
            "int": [0, 1, 2],
            "double": [0.5, 1.0, 1.04, 1.05, 2.0],
        }
        columns = SCHEMAS[table_name].fields[2:]
        return [
            {
                **{
                    c.name: maybe_null(
                        rng.choice(samples_by_type[c.dataType.simpleString()])
                    )
                    for c in columns
                }
            }
            | make_keys()
            for _ in range(n_rows)
        ]

    def add_ids_and_duplicates(id_column, records):
        numbered = [{**record, id_column: n} for n, record in enumerate(records)]
        return numbered + rng.sample(numbered, len(numbered) // 5)

    def add_random_row_ids(records):
        ids = rng.sample(range(10 * len(records)), len(records))
        return [{**record, "row_id": row_id} for record, row_id in zip(records, ids)]

    return {
        "race_results": add_random_row_ids([make_result() for _ in range(n_results)]),
        "race_entries": add_random_row_ids(
            [make_entry(make_race_keys(64, 80)) for _ in range(300)]
        ),
        "race_qualifying": add_random_row_ids(
            [
                {
                    **make_qualifying_lap(),
                    "start_pos": maybe_null(float(rng.randint(0, 42))),
                }
                for _ in range(900)
            ]
        ),
        "speed_runs": add_ids_and_duplicates(
            "run_id", [make_qualifying_lap() for _ in range(900)]
        ),
        "race_calendar": [
            {**make_race_keys(), **make_race_attributes(n), "sked_id": n}
            for n in range(3, 85)
        ],
        "result_pages": [make_result_page() for _ in range(40)] * 2,
        "entry_requests": [
            {**make_race_keys(74, 84), "roster_csv": make_roster_csv()}
            for _ in range(30)
        ],
        "matchup_requests": add_ids_and_duplicates(
            "request_id", [make_matchup_request() for _ in range(200)]
        ),
        "race_facts": make_facts("race_facts", 80, make_race_keys),
        "weather_reports": add_ids_and_duplicates(
            "row_id", make_facts("weather_reports", 80, make_race_keys)
        ),
        "track_facts": make_facts(
            "track_facts", 12, lambda: {"track_canonical": rng.choice(TRACKS)}
        ),
    }
