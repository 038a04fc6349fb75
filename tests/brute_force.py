"""Brute-force reference implementations for testing Spark job logic that SQL cannot express."""

from __future__ import annotations

import hashlib
import math
import re

import numpy as np
import pandas as pd

from tests.support import load
from wearcast.schema import FEATURES

MISSING_TOKENS = {"", "NA", "N/A", "NaN", "nan", "NULL", "null"}


def filter_finite_rows(df: pd.DataFrame, columns) -> pd.DataFrame:
    return df[np.isfinite(df[list(columns)].to_numpy(float)).all(axis=1)]


def load_histories(data_dir: str) -> pd.DataFrame:
    """Load the telemetry and add uncapped ``life``, capped ``rul`` and each engine's cross-validation fold."""
    telemetry = load(data_dir, "telemetry")
    remaining_life = (
        telemetry.groupby("unit")["cycle"].transform("max") - telemetry["cycle"]
    )
    return telemetry.assign(
        life=remaining_life,
        rul=remaining_life.clip(upper=125),
        fold=assign_folds(telemetry["unit"]),
    )


def load_latest_readings(data_dir: str) -> pd.DataFrame:
    readings = load(data_dir, "service_readings").dropna(subset=["unit", "cycle"])
    return readings.sort_values(
        ["unit", "cycle", "reading_id"], ascending=[True, False, True]
    ).drop_duplicates("unit")


def assign_folds(units: pd.Series, n_folds: int = 4, seed: int = 42) -> pd.Series:
    shuffled_units = sorted(
        set(units.dropna()),
        key=lambda unit: hashlib.md5(f"{seed}:{int(unit)}".encode()).hexdigest(),
    )
    return units.map(
        {
            unit: n_folds * rank // len(shuffled_units)
            for rank, unit in enumerate(shuffled_units)
        }
    )


def magnitudes(df: pd.DataFrame) -> pd.Series:
    return df[list(FEATURES)].abs().mean(axis="columns")


def asymmetric_penalties(errors) -> np.ndarray:
    return np.expm1(np.maximum(errors / 10, errors / -13))


def fit_least_squares(x, y) -> np.ndarray:
    """Return the minimum-norm least-squares coefficients, followed by the intercept."""
    x, y = np.asarray(x, float), np.asarray(y, float)
    weights = np.linalg.lstsq(x - x.mean(axis=0), y - y.mean(), rcond=1e-9)[0]
    return np.append(weights, y.mean() - x.mean(axis=0) @ weights)


def predict_linear(x, coefficients: np.ndarray) -> np.ndarray:
    return (np.asarray(x, float) * coefficients[:-1]).sum(axis=1) + coefficients[-1]


def fit_logistic(x, labels) -> tuple[np.ndarray, float]:
    """Minimise the class-balanced, L2-penalised log loss exactly. Return the coefficients (intercept last) and loss."""
    y = np.asarray(labels, float)
    design = np.column_stack([x, np.ones(len(y))])
    sample_weight = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
    ridge = np.append(np.ones(design.shape[1] - 1), 0)
    coefficients = np.zeros(design.shape[1])
    for _ in range(40):
        p = sigmoid(design @ coefficients)
        hessian = design.T @ (
            design * (sample_weight * p * (1 - p))[:, None]
        ) + np.diag(ridge)
        coefficients -= np.linalg.solve(
            hessian, design.T @ (sample_weight * (p - y)) + ridge * coefficients
        )
    logits = design @ coefficients
    return (
        coefficients,
        sample_weight @ (np.logaddexp(0, logits) - y * logits)
        + ridge @ coefficients**2 / 2,
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logits))


def f1(labels, predictions) -> float:
    return (
        2 * np.sum(labels & predictions) / max(np.sum(labels) + np.sum(predictions), 1)
    )


def roc_auc(labels, scores) -> float:
    labels, scores = np.asarray(labels), np.asarray(scores)
    negative_scores = scores[~labels]
    return np.mean(
        [
            np.mean(score > negative_scores) + np.mean(score == negative_scores) / 2
            for score in scores[labels]
        ]
    )


def average_precision(labels, scores) -> float:
    labels, scores = np.asarray(labels), np.asarray(scores)
    return np.mean([labels[scores >= threshold].mean() for threshold in scores[labels]])


def read_csv(text: str) -> list[list[str]] | None:
    """Parse CSV text into records, one character at a time. Return None if a quoted field is unterminated."""
    text = text.removeprefix("\ufeff")
    records = []
    cells = []
    cell = []
    state = "start"
    pos = 0
    while pos < len(text):
        char, pair = text[pos], text[pos : pos + 2]
        if state == "quoted":
            if char == '"' and pair != '""':
                state = "bare"
            else:
                cell.append(char)
                pos += pair == '""'
        elif char == '"' and state == "start":
            state = "quoted"
        elif char == ",":
            cells = [*cells, "".join(cell)]
            cell = []
            state = "start"
        elif char == "\n":
            if cells or state != "start":
                records.append([*cells, "".join(cell)])
            cells, cell, state = [], [], "start"
        elif pair != "\r\n":
            cell.append(char)
            state = "bare"
        pos += 1
    if state == "quoted":
        return None
    return [*records, [*cells, "".join(cell)]] if cells or state != "start" else records


class Upload:
    """An uploaded CSV file, validated and scored in plain Python."""

    def __init__(self, upload_id: int, text: str):
        self.id = upload_id
        self.header, *records = read_csv(text) or [None]
        readable = self.header is not None and all(
            len(record) <= len(self.header) for record in records
        )
        self.records = (
            [record + [""] * (len(self.header) - len(record)) for record in records]
            if readable
            else []
        )
        self.missing = (
            [name for name in FEATURES if name not in self.header] if readable else None
        )
        self.status = (
            "unreadable"
            if not readable
            else "missing_columns" if self.missing else "ok"
        )
        self.values = []
        if self.status == "ok":
            cells = [
                [self.cell(record, name) for name in FEATURES]
                for record in self.records
            ]
            try:
                self.values = [
                    [_parse_number(cell) for cell in record if cell is not None]
                    for record in cells
                ]
            except ValueError:
                self.status = "bad_value"
        self.estimates = [
            (
                round(1250 * math.exp(-sum(map(abs, values)) / len(values))) / 10
                if values
                else None
            )
            for values in self.values
        ]

    def cell(self, record: list[str], name: str) -> str | None:
        text = record[self.header.index(name)] if name in self.header else ""
        return None if text in MISSING_TOKENS else text


def uploads(data_dir: str) -> list[Upload]:
    df = load(data_dir, "uploads").sort_values("upload_id")
    return [Upload(row.upload_id, row.csv_text) for row in df.itertuples()]


def _parse_number(cell: str) -> float:
    if re.search("[^-+0-9.eE ]", cell):
        raise ValueError(cell)
    return float(cell)
