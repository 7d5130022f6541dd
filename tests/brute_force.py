"""Brute-force Python reference implementations of the jobs that cannot be expressed in SQL."""

import csv
import io
import re
from html.parser import HTMLParser

import numpy as np
import pandas as pd

from raceform.schemas import CAR_COLUMNS, RACE_CONTEXT, RACE_KEYS

DATE_ORDER = ["race_date", "season", "season_race_num", "driver_id", "sked_id"]


class Page(HTMLParser):
    """A page's text fragments and first table, extracted with the standard library HTML parser."""

    def __init__(self, markup):
        super().__init__()
        self.fragments, self.has_table = [], False
        self._headers, self._rows = [], []
        self._in_table = self._hidden = self._in_text = False
        self._row = self._cell = None
        self.feed(markup or "")
        self.close()
        self.headers = [self._text(cell) for cell in self._headers]
        self.rows = [
            [self._text(cell) for cell in row] for row in self._rows if len(row) >= 3
        ]

    @staticmethod
    def _text(cell):
        return "".join("".join(fragment).strip() for fragment in cell)

    def handle_starttag(self, tag, attrs):
        self._in_text, self._hidden = False, tag in ("script", "style")
        if tag == "table" and not self.has_table:
            self.has_table = self._in_table = True
        elif self._in_table and tag == "tr":
            self._row, self._cell = [], None
            self._rows.append(self._row)
        elif self._in_table and tag in ("td", "th"):
            self._cell = []
            parent_row = self._headers if tag == "th" else self._row
            if parent_row is not None:
                parent_row.append(self._cell)

    def handle_endtag(self, tag):
        self._in_text = self._hidden = False
        if tag in ("td", "th", "tr", "table"):
            self._cell = None
        if tag == "tr":
            self._row = None
        if tag == "table":
            self._in_table = False

    def handle_comment(self, data):
        self._in_text = False

    def handle_data(self, data):
        if self._hidden:
            return
        if not self._in_text:
            self._in_text = True
            self.fragments.append([])
            if self._cell is not None:
                self._cell.append(self.fragments[-1])
        self.fragments[-1].append(data)

    def shows_race_of(self, page):
        text = " ".join("".join(fragment) for fragment in self.fragments)
        return "Race {season_race_num} of {season}".format(**page) in text


def slug(name):
    return None if name is None else name.lower().replace(" ", "_")


def number(text):
    is_decimal = re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text or "", re.ASCII
    )
    return float(text) if is_decimal else None


def nulls_last(*columns):
    return lambda row: [(row[column] is None, row[column]) for column in columns]


def last_per_key(rows, *key_columns):
    """Deduplicate by key, keeping the last occurrence and preserving input order."""
    last_indices = {
        tuple(row[column] for column in key_columns): index
        for index, row in enumerate(rows)
    }
    return [rows[index] for index in sorted(last_indices.values())]


def table_rows(pages):
    return [
        {
            **page,
            "row_pos": row_pos,
            "headers": parsed.headers,
            "cells": cells,
            "page": parsed,
        }
        for page in sorted(pages, key=nulls_last("page_id"))
        for parsed in [Page(page["html"])]
        for row_pos, cells in enumerate(parsed.rows, start=1)
    ]


def parsed_rows(pages):
    defaults = {"Team": "Unknown Team", "Make": "Unknown", "Status": "Running"}
    numeric_columns = dict(
        start_pos="Start", finish_pos="Finish", pts="Pts", laps="Laps", led="Led"
    )
    rows = [row for row in table_rows(pages) if row["page"].shows_race_of(row)]
    for row in rows:
        fields = defaults | dict(zip(row["headers"], row["cells"]))
        non_empty_fields = {header: text for header, text in fields.items() if text}
        row.update({header.lower(): fields[header] for header in defaults})
        row.update(
            {
                column: number(fields.get(header))
                for column, header in numeric_columns.items()
            }
        )
        row["driver"] = non_empty_fields.get("Driver", row["cells"][0])
        row["car_number"] = non_empty_fields.get(
            "Car", non_empty_fields.get("Car #", "")
        )
        row["driver_id"] = slug(row["driver"])
    return rows


def race_context(row, calendar, day):
    race_num = row["season_race_num"]
    date = f"{row['season']}-01-{day:02d}"
    placeholders = [
        date,
        date,
        f"Track {race_num}",
        f"Race {race_num}",
        f"Race {race_num}",
        "intermediate_1p5",
    ]
    calendar_entry = next(
        (race for race in calendar if race["sked_id"] == row["sked_id"]), {}
    )
    return {
        column: (
            placeholder
            if calendar_entry.get(column) is None
            else calendar_entry[column]
        )
        for column, placeholder in zip(RACE_CONTEXT, placeholders)
    }


def ingest_pages(pages, stored, calendar):
    rows = [
        {**row, "origin": "stored"}
        | ({"driver_id": slug(row["driver"])} if row["driver_id"] is None else {})
        for row in sorted(stored, key=nulls_last("row_id"))
    ]
    for row in parsed_rows(pages):
        source = {"origin": "page", "source_rank": 1, "source_name": "result_page"}
        rows.append({**row, **race_context(row, calendar, 1), **source})
    return last_per_key(
        last_per_key(rows, "sked_id", "driver_id"), "sked_id", "driver", "car_number"
    )


def roster_rows(request):
    text = io.StringIO((request["roster_csv"] or "").removeprefix("\ufeff"), newline="")
    header, *records = [record for record in csv.reader(text) if record] or [[]]
    columns = dict(
        driver="Driver", team="Team", make="Make", car_number="CarNumber", notes="Notes"
    )
    rows = []
    for record_no, record in enumerate(records, start=1):
        first_value_by_header = dict(reversed(list(zip(header, record))))
        fields = {
            column: first_value_by_header.get(name) or None
            for column, name in columns.items()
        }
        rows.append({**request, "record_no": record_no, **fields})
    return rows


def entries(requests, results, calendar, stored):
    """Upsert the requested race entries into ``stored``. ``results`` must be in load order."""
    history = sorted(
        last_per_key(results, "sked_id", "driver_id"), key=nulls_last(*DATE_ORDER)
    )
    rows = [
        {**row, "origin": "stored"} for row in sorted(stored, key=nulls_last("row_id"))
    ]
    for request in sorted(requests, key=nulls_last("request_id")):
        race_num = request["season_race_num"]
        series_history = [
            row for row in history if row["series_id"] == request["series_id"]
        ]
        origin = "history"
        roster = [row for row in series_history if row["season_race_num"] == race_num]
        if request["roster_csv"] is not None:
            origin, roster = "manual", roster_rows(request)
        elif not roster:
            origin, roster = "first_eight", series_history[:8]
        race = {key: request[key] for key in RACE_KEYS} | race_context(
            request, calendar, race_num
        )
        for car in roster:
            entry = {column: car[column] for column in CAR_COLUMNS} | {
                "start_pos": None
            }
            rows.append(
                {**race, **entry, "driver_id": slug(car["driver"]), "origin": origin}
            )
    return last_per_key(rows, "sked_id", "driver_id")


def split(table, label="target_finish", order=DATE_ORDER):
    rows = table.dropna(subset=label).sort_values(list(order), na_position="last")
    return rows.iloc[: len(rows) * 4 // 5], rows.iloc[len(rows) * 4 // 5 :]


class LogisticOptimum:
    """L2-regularised logistic regression, fitted in memory with damped Newton steps."""

    def __init__(self, train: pd.DataFrame, inputs, label):
        self.medians = train[list(inputs)].dropna(axis=1, how="all").median()
        self.classes = train[label].unique()
        x = self._matrix(train)
        y = train[label].to_numpy(float)
        ridge = np.diag([0.0] + [1.0] * len(self.medians))
        self.weights = np.zeros(x.shape[1])
        for _ in range(80 if len(self.classes) > 1 else 0):
            p = np.exp(-np.logaddexp(0, -x @ self.weights))
            hessian = x.T @ (x * (p * (1 - p))[:, None]) + ridge
            self.weights -= (
                np.linalg.solve(hessian, x.T @ (p - y) + ridge @ self.weights) / 2
            )

    def _matrix(self, rows):
        inputs = rows[self.medians.index].fillna(self.medians).to_numpy(float)
        return np.column_stack([np.ones(len(rows)), inputs])

    def chances(self, rows):
        if len(self.classes) == 1:
            return np.full(len(rows), float(self.classes[0]))
        return np.exp(-np.logaddexp(0, -self._matrix(rows) @ self.weights))


def auc(labels, scores):
    labels, scores = np.asarray(labels), np.asarray(scores)
    negatives = scores[labels == 0]
    return np.mean(
        [(1 + np.sign(score - negatives)).mean() / 2 for score in scores[labels == 1]]
    )
