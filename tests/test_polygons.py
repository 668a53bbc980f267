"""Test polygon areas on known shapes, and against brute-force point counts on random shapes."""

from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbsight.imaging.polygons import (
    count_covered_pixels,
    enclosed_area,
    intersection_areas,
    union_boundary,
)
from tests.building import rectangle

TRIANGLE = [[0, 0], [100, 0], [0, 100]]
L_SHAPE = [[0, 0], [100, 0], [100, 50], [50, 50], [50, 100], [0, 100]]

coordinates = st.integers(-8, 56).map(lambda quarters: quarters / 4)
polygon_sets = st.lists(
    st.lists(st.lists(coordinates, min_size=2, max_size=2), max_size=7), max_size=3
)


def shared(box: tuple, polygons: list) -> float:
    unions = [union_boundary([TRIANGLE]), union_boundary(polygons)]
    return intersection_areas(np.array([box], float).T, unions, np.array([1]))[0]


def edges(polygon: list) -> list:
    return list(zip(polygon, polygon[1:] + polygon[:1]))


def contains_point(polygon: list, x: int, y: int) -> bool:
    inside = False
    for (xa, ya), (xb, yb) in edges(
        [[int(value) for value in point] for point in polygon]
    ):
        if (
            (xb - xa) * (y - ya) == (yb - ya) * (x - xa)
            and (x - xa) * (x - xb) <= 0
            and (y - ya) * (y - yb) <= 0
        ):
            return True
        inside ^= (ya > y) != (yb > y) and x < xa + Fraction(
            (y - ya) * (xb - xa), yb - ya
        )
    return inside


@pytest.mark.parametrize(
    ("road", "area"),
    [
        (TRIANGLE, 1250),
        (L_SHAPE, 1875),
        (L_SHAPE[::-1], 1875),
        (L_SHAPE + L_SHAPE[:1], 1875),
    ],
)
def test_intersection_area_of_known_shapes(road, area):
    assert shared((25, 25, 75, 75), [road]) == pytest.approx(area)


@pytest.mark.parametrize(
    ("outlines", "area"),
    [
        ([rectangle(0, 0, 100, 100), rectangle(50, 50, 150, 150)], 17_500),
        (
            [
                rectangle(0, 0, 100, 100),
                rectangle(0, 100, 100, 150),
                rectangle(0, 0, 100, 100),
            ],
            15_000,
        ),
        ([[[0, 0], [100, 100], [100, 0], [0, 100]]], 5_000),
        ([], 0),
    ],
)
def test_union_area_of_known_shapes(outlines, area):
    assert enclosed_area(union_boundary(outlines)) == pytest.approx(area)


def test_pixel_count_includes_boundary():
    assert count_covered_pixels([rectangle(0, 0, 100.9, 100.9)], 1280, 720) == 10_201


@settings(max_examples=300)
@given(polygon_sets)
def test_pixel_count_matches_brute_force(polygons):
    expected = sum(
        any(contains_point(polygon, x, y) for polygon in polygons)
        for x in range(12)
        for y in range(9)
    )
    assert count_covered_pixels(polygons, 12, 9) == expected


@settings(max_examples=200)
@given(polygon_sets, coordinates, coordinates)
def test_intersection_area_matches_grid_sampling(polygons, left, top):
    x, y = np.meshgrid(
        left + (np.arange(400) + 0.4142) / 80, top + (np.arange(400) + 0.5772) / 100
    )
    covered = np.zeros(x.shape, bool)
    for polygon in polygons:
        crossings = [
            ((ya > y) != (yb > y)) & (x < xa + (y - ya) * (xb - xa) / (yb - ya))
            for (xa, ya), (xb, yb) in edges(polygon)
            if ya != yb
        ]
        covered |= sum(crossings) % 2 == 1
    assert shared((left, top, left + 5, top + 4), polygons) == pytest.approx(
        covered.mean() * 20, abs=0.03
    )


@given(polygon_sets, coordinates, coordinates)
def test_quadrant_intersections_sum_to_union_area(polygons, x, y):
    quadrants = [(-9, -9, x, y), (x, -9, 99, y), (-9, y, x, 99), (x, y, 99, 99)]
    area = enclosed_area(union_boundary(polygons))
    assert sum(shared(quadrant, polygons) for quadrant in quadrants) == pytest.approx(
        area, abs=1e-9
    )
    assert (
        area
        <= sum(enclosed_area(union_boundary([polygon])) for polygon in polygons) + 1e-9
    )
