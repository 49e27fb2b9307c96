"""Nearest spellings, nearest neighbours and agreed facts against all pairs and plain loops.  All rows are made up."""

from __future__ import annotations

import math
import os
import random
import re

import pytest

from leadforge.operators import spelling
from leadforge.operators.nearest import nearest_places
from leadforge.operators.sizing import broadcast_if_small
from leadforge.operators.spelling import nearest_spellings
from leadforge.operators.voting import agreed_values
from leadforge.plans import facts, places
from leadforge.plans.locations import location_geocode, region_select
from tests.conftest import data_root

RANDOM = random.Random(4)


def fold(text):
    return re.sub(r"\s+", " ", text.lower()).strip()


def similar(a, b):
    a, b = ({t[k : k + 3] for k in range(len(t) - 2)} for t in (fold(a), fold(b)))
    return len(a & b) / len(a | b) if a | b else 0


def test_nearest_spelling_equals_all_pairs(spark):
    streets = ["Main Street", "Mill Lane", "Hauptstraße", "Rue de  la Gare", "main street"]
    known = list({f"{RANDOM.randint(1, 9)} {RANDOM.choice(streets)}, {RANDOM.choice(['Ulm', 'Köln', 'Paris'])}" for _ in range(80)}) + ["ab", ""]
    asked = []
    for text in known + ["1 Main Street, Ulm 7", "unlike any other"]:
        for _ in range(3):
            at = RANDOM.randrange(len(text) + 1)
            asked.append(text[:at] + RANDOM.choice(["", "x", " "]) + text[at + RANDOM.randint(0, 2) :])
    for least in (0.7, 0.4):
        want = {}
        for a in set(asked):
            near = [(-similar(a, b), b) for b in known if re.findall(r"\d+", a) == re.findall(r"\d+", b) and similar(a, b) >= least]
            if near:
                want[a] = (min(near)[1], round(-min(near)[0], 9))
        table = lambda rows: spark.createDataFrame([(r,) for r in rows] + [(None,)], "text string")
        got = {r.text: (r.match, round(r.similarity, 9)) for r in nearest_spellings(table(asked), table(known), least).collect()}
        assert got == want and want


def test_pieces_of_texts_are_not_shuffled_to_be_counted(spark):
    table = lambda rows: spark.createDataFrame([(r,) for r in rows], "text string")
    joined = []
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(spelling, "broadcast_if_small", lambda df: joined.append(df.columns) or broadcast_if_small(df))
        got = nearest_spellings(table(["1 Mill Lne, Ulm", "1 Mill Lne, Ulm", ""]), table(["1 Mill Lane, Ulm", "2 Mill Lane, Ulm"]), 0.5).collect()
    assert [(r.text, r.match) for r in got] == [("1 Mill Lne, Ulm", "1 Mill Lane, Ulm")]
    assert joined == [["piece", "n"]]  # one row per piece, never per text


def km(a, b):
    (la, oa), (lb, ob) = (tuple(map(math.radians, x)) for x in (a, b))
    h = math.sin((la - lb) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((oa - ob) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def nearest(place, known):
    least = min(km(place, (lat, lon)) for lat, lon, _ in known)
    return min((name, round(km(place, (lat, lon)), 6)) for lat, lon, name in known if km(place, (lat, lon)) < least + 0.001)


@pytest.mark.parametrize("compared_per_place", [50, 3, 0])
def test_nearest_place_equals_all_pairs_across_the_date_line_and_poles(spark, compared_per_place):
    known = [(RANDOM.uniform(-90, 90), RANDOM.uniform(-180, 180), f"n{k:03}") for k in range(60)]
    known += [(52.5, 13.4, "b2"), (52.5, 13.4, "b1"), (52.500001, 13.4, "a"), (10.0, 179.99, "east"), (89.9, 0.0, "pole")]
    asked = [(52.5, 13.4), (52.49, 13.41), (10.0, -179.99), (89.95, 180.0), (90.0, 0.0), (-90.0, 5.0)]
    asked += [(RANDOM.uniform(-90, 90), RANDOM.uniform(-180, 180)) for _ in range(60)]
    table = spark.createDataFrame(asked, "latitude double, longitude double")
    got = nearest_places(table, spark.createDataFrame(known, "latitude double, longitude double, neighbour string"), compared_per_place).collect()
    assert {(r.latitude, r.longitude): (r.neighbour, round(r.distance_km, 6)) for r in got} == {a: nearest(a, known) for a in asked}
    assert nearest_places(table, spark.createDataFrame([], "latitude double, longitude double, neighbour string")).collect() == []


def test_two_far_towns_are_not_compared_place_by_place(spark):
    town = lambda lat, lon, n: [(lat + RANDOM.uniform(-0.05, 0.05), lon + RANDOM.uniform(-0.05, 0.05)) for _ in range(n)]
    asked, known = town(40.7, -74.0, 300), [(*place, f"n{k}") for k, place in enumerate(town(48.1, 11.6, 300) + town(-33.9, 151.2, 300))]
    table = spark.createDataFrame(asked, "latitude double, longitude double")
    got = nearest_places(table, spark.createDataFrame(known, "latitude double, longitude double, neighbour string"), 10).collect()
    assert {(r.latitude, r.longitude): (r.neighbour, round(r.distance_km, 6)) for r in got} == {a: nearest(a, known) for a in asked}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_region_by_neighbour(spark, scale):
    root = os.path.join(data_root(), scale)
    if not os.path.isdir(root):
        pytest.skip(f"no {scale} tables")
    regions = {r.LocationID: r.Classification for r in region_select(spark, root).collect()}
    spots = {
        (r.LocationID, r.latitude, r.longitude) for r in location_geocode(spark, root).collect()
        if r.latitude is not None and r.longitude is not None and abs(r.latitude) <= 90 and abs(r.longitude) <= 180
    }
    known = [(lat, lon, i) for i, lat, lon in spots if regions[i] not in (None, "Virtual")]
    want = set()
    for i, lat, lon in spots:
        if regions[i] is None:
            name, away = nearest((lat, lon), known) if known else (None, None)
            want.add((i, lat, lon, name, regions.get(name), away))
    got = places.region_by_neighbour(spark, root).collect()
    assert {(*r[:5], None if r.distance_km is None else round(r.distance_km, 6)) for r in got} == want and len(got) == len(want)


def test_sources_that_agree_with_others_win_conflicts(spark):
    # Two hosts confirm each other on four companies; a third contradicts them, and alone disputes company 5.
    claims = [(c, str(10 * c), host) for c in range(1, 5) for host in ("a", "b")] + [(c, "7", "liar") for c in range(1, 5)]
    claims += [(5, "1", "liar"), (5, "9", "a"), (6, "4", "new"), (6, "2", "newer"), (6, "2", "newer")]
    table = spark.createDataFrame(claims, "company long, value string, source string")
    got = {r.company: r.value for r in agreed_values(table, ["company"]).collect()}
    assert got == {1: "10", 2: "20", 3: "30", 4: "40", 5: "9", 6: "2"}
