"""Brute-force reference implementations of the library's Spark computations, in plain Python and NumPy."""

from __future__ import annotations

import csv
import math
import re
from collections.abc import Sequence
from datetime import UTC, date, datetime

import numpy as np
import pandas as pd

from tests.conventions import COLUMN_ALIASES, NULL_MARKERS, OUTCOME_NAMES, WHITESPACE
from wardlight.exports import ADMISSIONS, APPOINTMENTS, FLAG_COLUMNS, ExportSchema
from wardlight.models.features import CATEGORIES, LABEL, NUMERIC_FEATURES

_VALID_YEARS = range(1678, 2262)


def number(cell: str | None) -> float | None:
    text = (cell or "").strip(" ")
    try:
        value = float(text)
    except ValueError:
        return None
    return (
        value if set(text) <= set("0123456789+-.eE") and math.isfinite(value) else None
    )


def time(cell: str | None) -> datetime | None:
    """Parse a cell as a naive UTC datetime, or return None if it is invalid."""
    text = (cell or "").strip(" ")
    patterns = [
        "9999-99-99",
        *(
            f"9999-99-99{sep}99:99:99{tz}"
            for sep in "T "
            for tz in ("", "Z", "+99:99", "-99:99")
        ),
    ]
    if (
        re.sub("[0-9]", "9", text) not in patterns
        or text[20:] > "18:00"
        or text[23:] > "59"
        or text[11:13] > "23"
    ):
        return None
    try:
        timestamp = datetime.fromisoformat(text)
    except ValueError:
        return None
    if timestamp.year not in _VALID_YEARS:
        return None
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def day(cell: str | None) -> date | None:
    text = (cell or "").strip(" ")
    pattern = re.sub("[0-9]", "9", text)
    if pattern not in (
        "9999-99-99",
        "9/9/9999",
        "99/9/9999",
        "9/99/9999",
        "99/99/9999",
    ):
        return None
    try:
        value = date(
            *map(int, text.split("-") if "-" in text else reversed(text.split("/")))
        )
    except ValueError:
        return None
    return value if value.year in _VALID_YEARS else None


def code(cell: str | None) -> str | None:
    return None if cell is None else cell.strip(WHITESPACE).upper()


def compute_stay_measures(record: dict) -> tuple[float | None, str | None, str | None]:
    """Return the length of stay, its source and the normalised outcome for a raw admission record."""
    admitted = day(record["d_o_a"])
    discharged = day(record["d_o_d"])
    reported_days = number(record["duration_of_stay"])
    outcome = OUTCOME_NAMES.get(code(record["outcome"]), code(record["outcome"]))
    if reported_days is not None:
        return reported_days, "reported", outcome
    return (
        (float((discharged - admitted).days), "computed", outcome)
        if admitted and discharged
        else (None, None, outcome)
    )


def parse_csv_line(line: str) -> list[str] | None:
    """Parse a CSV line into fields, or return None if the fields do not round-trip to the original line."""
    fields = [
        field.replace("\0", "\r")
        for field in next(csv.reader([line.replace("\r", "\0")]))
    ]
    remaining = f",{line}"
    for field in fields:
        is_quoted = remaining.startswith(',"') or '"' in field
        serialized = ',"' + field.replace('"', '""') + '"' if is_quoted else f",{field}"
        if not remaining.startswith(serialized):
            return None
        remaining = remaining.removeprefix(serialized)
    return None if remaining else fields


def parse_source_files(
    files: Sequence[dict], export: ExportSchema
) -> tuple[list[dict], list[tuple[int, int, str]]]:
    """Return the accepted records in file order, and the file ID, line number and text of each rejected line."""
    accepted, rejected = [], []
    for file in sorted(files, key=lambda file: file["file_id"]):
        numbered_lines = enumerate(
            re.split("\r?\n", file["content"].removeprefix("\ufeff")), 1
        )
        lines = [(line_no, line) for line_no, line in numbered_lines if line]
        header = parse_csv_line(lines[0][1]) if lines else None
        names = [
            "_".join(re.findall("[a-z0-9]+", name.lower())) for name in header or ()
        ]
        for line_no, line in lines[1:]:
            fields = parse_csv_line(line)
            if (
                fields is None
                or len(fields) > len(names)
                or len(set(names)) < len(names)
            ):
                rejected.append((file["file_id"], line_no, line))
                continue
            cells = {
                name: cell
                for name, cell in zip(names, fields)
                if cell not in NULL_MARKERS
            }
            record = {
                "file_id": file["file_id"],
                "line_no": line_no,
                "has_ids": bool(set(export.ids) & set(names)),
            }
            for column in export.columns:
                source_column = next(
                    (
                        name
                        for name in (column, *COLUMN_ALIASES.get(column, ()))
                        if name in names
                    ),
                    None,
                )
                record[column] = cells.pop(source_column, None)
            record["unknown_cells"] = (
                "\n".join(map("=".join, sorted(cells.items()))) or None
            )
            accepted.append(record)
    return accepted, rejected


def typed_appointment(record: dict) -> tuple[tuple, list]:
    """Return the record's deduplication key and typed values. Derived values only need the correct null status."""
    parsers = dict.fromkeys(("scheduledday", "appointmentday"), time)
    parsers |= dict.fromkeys(("age", *FLAG_COLUMNS), number)
    row = {
        name: parsers.get(name, lambda cell: cell)(record[name])
        for name in APPOINTMENTS.columns
    }
    dedup_key = tuple(
        row[name] for name in (APPOINTMENTS.ids if record["has_ids"] else row)
    )
    derived = [
        row["scheduledday"] and row["appointmentday"],
        {"Yes": 1, "No": 0}.get(row["no_show"]),
    ]
    return dedup_key, [*row.values(), *derived]


def typed_admission(record: dict) -> tuple[tuple, list]:
    parsers = dict.fromkeys(("d_o_a", "d_o_d"), day)
    parsers |= {"age": number, "gender": code}
    row = {
        name: parsers.get(name, lambda cell: cell)(record[name])
        for name in ADMISSIONS.columns
    }
    length_of_stay, _, outcome = compute_stay_measures(record)
    return tuple(row.values()), [
        *row.values(),
        row["d_o_a"] and row["d_o_d"],
        length_of_stay,
        outcome,
    ]


def auc(scores: Sequence[float], labels: Sequence[float]) -> float | None:
    """Compute ROC AUC by comparing every positive example with every negative example."""
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    margins = np.subtract.outer(scores[labels == 1], scores[labels == 0])
    return (np.sign(margins).mean() + 1) / 2 if margins.size else None


def build_design_matrix(df: pd.DataFrame, train_df: pd.DataFrame) -> pd.DataFrame:
    """Build an intercept, standardised numeric features and one-hot columns that omit the most frequent level."""
    numeric_cols = list(NUMERIC_FEATURES)
    scaled = (
        (df[numeric_cols] - train_df[numeric_cols].mean())
        / train_df[numeric_cols].std(ddof=0).replace(0, 1)
    ).fillna(0)
    indicators = {}
    for category in CATEGORIES:
        for level in train_df[category].fillna("nan").value_counts().index[1:]:
            indicators[f"{category}_{level}"] = df[category].fillna("nan") == level
    return pd.concat(
        [scaled.assign(intercept=1), pd.DataFrame(indicators)], axis=1
    ).astype(float)


def fit_logistic_regression(
    design: pd.DataFrame, labels: pd.Series
) -> tuple[pd.Series, pd.Series]:
    """Fit a logistic regression by maximum likelihood and return the coefficients and their standard errors."""
    matrix = design.to_numpy()
    coefficients = np.zeros(design.shape[1])
    for _ in range(25):
        probabilities = np.exp(-np.logaddexp(0, -matrix @ coefficients))
        covariance = np.linalg.pinv(
            (matrix.T * probabilities * (1 - probabilities)) @ matrix, hermitian=True
        )
        coefficients += covariance @ matrix.T @ (labels.to_numpy() - probabilities)
    return pd.Series(coefficients, design.columns), pd.Series(
        np.sqrt(np.abs(np.diag(covariance))), design.columns
    )


def predict_mle_probabilities(df: pd.DataFrame, train_df: pd.DataFrame) -> pd.Series:
    """Fit a maximum-likelihood model on ``train_df`` and predict probabilities for ``df``."""
    coefficients, _ = fit_logistic_regression(
        build_design_matrix(train_df, train_df), train_df[LABEL]
    )
    return np.exp(-np.logaddexp(0, -build_design_matrix(df, train_df) @ coefficients))


def log_loss(probabilities: pd.Series, labels: pd.Series) -> float:
    return -np.log(np.where(labels == 1, probabilities, 1 - probabilities)).mean()
