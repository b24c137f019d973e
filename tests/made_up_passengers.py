"""Synthetic passenger records in which survival depends on sex and class."""

import random

from tabflow.passengers import COLUMNS, LAYOUT

CSV_HEADERS = [field.heading for field in LAYOUT]


def make_passenger(passenger_id, **overrides):
    """Return a passenger as a dict in column order, generated deterministically from its ID."""
    rng = random.Random(passenger_id)
    sex = rng.choice(["male", "female"])
    pclass = rng.randint(1, 3)
    values = [
        passenger_id,
        int(rng.random() < (0.95 if sex == "female" else 0.4) - 0.1 * pclass),
        pclass,
        f"Orv, {rng.choice(['Mr', 'Mrs', 'Dr'])}. Tal",
        sex,
        rng.choice([None, 4.0, 22.0, 38.0, 61.5]),
        rng.randint(0, 3),
        rng.randint(0, 2),
        f"T {passenger_id // 3}",
        round(rng.uniform(5, 90), 2),
        None,
        rng.choice(["S", "C", "Q", None]),
    ]
    return dict(zip(COLUMNS, values)) | overrides


def rows(passenger_ids, **overrides):
    """Return one passenger tuple per ID, with values in column order."""
    return [
        tuple(make_passenger(passenger_id, **overrides).values())
        for passenger_id in passenger_ids
    ]
