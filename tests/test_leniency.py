"""Ratings without managers' leniency against a direct least-squares fit and planted effects."""

from __future__ import annotations

import datetime as dt
import os
import random

import numpy as np
import pytest

from staffwise.operators import leniency
from staffwise.operators.careers import reviews_by_position_held
from staffwise.sources.tables import CAREER_EVENT_SCHEMA, REVIEW_SCHEMA, HRTables, load_tables


def direct_fit(rows):
    """Levels of people and leniencies of managers from one large least-squares problem."""
    people, managers = ({k: i for i, k in enumerate(sorted({r[at] for r in rows}))} for at in (0, 1))
    x, y = np.zeros((len(rows) + len(managers), len(people) + len(managers))), np.zeros(len(rows) + len(managers))
    for i, (person, manager, rating) in enumerate(rows):
        x[i, people[person]] = x[i, len(people) + managers[manager]] = 1
        y[i] = rating
    for k in range(len(managers)):
        x[len(rows) + k, len(people) + k] = 10**0.5
    solved = np.linalg.solve(x.T @ x, x.T @ y)
    return {p: solved[i] for p, i in people.items()}, {m: solved[len(people) + i] for m, i in managers.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_fair_ratings_match_a_direct_fit(spark, tmp_path, folder):
    t = load_tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder))
    rated = t.with_table("review", t.review.distinct().where("manager_rating BETWEEN 1 AND 5"))
    rows = [(r.emp_id, r.manager_id, r.manager_rating) for r in reviews_by_position_held(rated).where("manager_id IS NOT NULL").collect()]
    levels, leniencies = direct_fit(rows)
    found = {r.emp_id: r for r in leniency.fair_manager_ratings(t, str(tmp_path)).collect()}
    assert found.keys() == levels.keys()
    for person, row in found.items():
        own = [r[2] for r in rows if r[0] == person]
        assert (row.n_reviews, row.avg_rating) == (len(own), pytest.approx(np.mean(own)))
        assert row.fair_rating == pytest.approx(levels[person], abs=2e-4)
    managers = {r.manager_id: r for r in spark.read.parquet(f"{tmp_path}/manager_leniency").collect()}
    assert {m: r.leniency for m, r in managers.items()} == pytest.approx(leniencies, abs=2e-4)
    assert sum(r.n_reviews for r in managers.values()) == len(rows)


def made_up_tables(spark, reviews, events):
    review = [(f"r{i}", p, d, None, None, None, None, rating, None) for i, (p, d, rating) in enumerate(reviews)]
    event = [(i, p, "hire" if i == 0 else "change", d, "role", 1, m) for i, (p, d, m) in enumerate(events)]
    return HRTables(spark, None, {"review": spark.createDataFrame(review, REVIEW_SCHEMA), "career_event": spark.createDataFrame(event, CAREER_EVENT_SCHEMA)})


def test_planted_leniency_is_recovered(spark, tmp_path):
    # Made-up people of equal merit, each under a strict manager first and a lenient one later.
    rng, first = random.Random(1), dt.date(2020, 1, 1)
    events, reviews = [], []
    for k in range(60):
        managers = rng.sample(["strict", "fair", "lenient"], 2)
        for part, manager in enumerate(managers):
            events.append((f"p{k}", first + dt.timedelta(1000 * part), manager))
            rating = {"strict": 2, "fair": 3, "lenient": 4}[manager]
            reviews += [(f"p{k}", first + dt.timedelta(1000 * part + 30 * j), rating) for j in range(1, 6)]
    t = made_up_tables(spark, reviews, events)
    found = leniency.fair_manager_ratings(t, str(tmp_path)).collect()
    assert all(abs(r.fair_rating - 3) < 0.1 for r in found) and {r.avg_rating for r in found} == {2.5, 3.0, 3.5}


def test_without_reviews_or_with_one_manager(spark, tmp_path):
    day = dt.date(2020, 5, 1)
    assert leniency.fair_manager_ratings(made_up_tables(spark, [], []), f"{tmp_path}/none").isEmpty()
    t = made_up_tables(spark, [("a", day, 5), ("a", day, 2), ("a", day, 9), (None, day, 4), ("b", day, 1)], [("a", day, "m")])
    assert [tuple(r) for r in leniency.fair_manager_ratings(t, f"{tmp_path}/one").collect()] == [("a", 2, 3.5, 3.5)]


def test_reviews_are_read_once(spark, sf0001, capsys):
    capsys.readouterr()
    leniency.ratings_by_manager(load_tables(spark, sf0001)).explain()
    assert sum("FileScan" in line and "review_date" in line for line in capsys.readouterr().out.splitlines()) == 1
