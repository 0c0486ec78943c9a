"""Tests for column expressions against hand-computed values."""

import math

import pytest

from placekin.functions import codes, geo
from placekin.functions.tokens import tokenize
from placekin.functions.users import user_key
from placekin.functions.weights import bell_weight, is_nonzero_weight
from placekin.params import Params
from tests.compare import assert_same_rows
from tests.wiki import INF, NAN


@pytest.fixture
def check(spark):
    """Return a helper that checks a column expression against `(*inputs, expected)` cases."""

    def assert_column_values(schema, column, *cases):
        input_df = spark.createDataFrame([case[:-1] for case in cases], schema)
        assert_same_rows(input_df.select("*", column).collect(), cases)

    return assert_column_values


def test_log_code_is_small_for_high_scores_and_zero_for_negligible_scores(check):
    check(
        "score double",
        codes.encode_score("score", 1.1),
        *[(2.0, 1), (1.0, 1), (0.5, 7), (0.1, 24), (0.01, 48), (1e-10, 241)],
        *[(1.1**-255.5, 255), (1e-11, 0), (0.0, 0)],
    )


def test_edge_code_is_never_zero(check):
    check(
        "edge double",
        codes.edge_code("edge", 1.1),
        (0.0, 255),
        (1e-11, 255),
        (0.5, 7),
        (9.0, 1),
    )


def test_packing_round_trips_up_to_max_page_id(check):
    cells = [(7, 200, 1992), (codes.MAX_PACKED_PAGE, 255, 2**31 - 1)]
    check("page int, code short", codes.pack_cell("page", "code"), *cells, (7, 0, 0))
    check(
        "cell int",
        codes.unpack_neighbor("cell"),
        *((cell, page) for page, _, cell in cells),
    )
    check(
        "cell int",
        codes.unpack_code("cell"),
        *((cell, code) for _, code, cell in cells),
    )
    codes.require_packable(8_388_607)
    with pytest.raises(OverflowError):
        codes.require_packable(8_388_608)


def test_user_key_keeps_separators_for_null_fields(check):
    check(
        "runm string, ruid string, ruip string",
        user_key(),
        (None, None, "192.0.2.4", "//192.0.2.4"),
        ("bob", "7", None, "bob/7/"),
        (None, "x", "", "/x/"),
        (None, None, None, "//"),
    )


def test_distance_is_null_unless_all_inputs_are_finite(check):
    km_per_degree = 6373 * math.pi / 180
    check(
        "a double, b double, c double, d double",
        geo.distance_km(*"abcd"),
        (0.0, 0.0, 0.0, 1.0, km_per_degree),
        (0.0, 179.5, 0.0, -179.5, km_per_degree),
        (0.0, 0.0, 0.0, 180.0, 180 * km_per_degree),
        (5.0, 5.0, 5.0, 5.0, 0.0),
        *((0.0, invalid_lng, 0.0, 1.0, None) for invalid_lng in (None, NAN, INF)),
    )


def test_clamp_latitude_preserves_null_and_nan(check):
    cases = [(90.0, 89.999), (-INF, -89.999), (12.5, 12.5), (None, None), (NAN, NAN)]
    check("lat double", geo.clamp_latitude("lat"), *cases)


def test_tokenize_lowercases_ascii_only(check):
    check(
        "title string",
        tokenize("title"),
        ("São Paulo", ["são", "paulo"]),
        ("Saint-Étienne", ["saint", "Étienne"]),
        ("New_York, NY 2", ["new", "york", "ny", "2"]),
        ("A–B\u00a0\U00010330", ["a–b\u00a0\U00010330"]),
        ("?!", []),
        (None, None),
    )


def test_weight_is_treated_as_zero_on_float32_underflow(spark):
    input_df = spark.createDataFrame([(2048,), (27_614,), (27_615,)], "df bigint")
    weights_df = input_df.withColumn("weight", bell_weight("1", "df", 2048, 7e6))
    centre, last_nonzero, underflow = weights_df.withColumn(
        "kept", is_nonzero_weight("weight")
    ).collect()
    assert centre.weight == pytest.approx(math.log(2) / 2048)
    assert last_nonzero.kept and not underflow.kept and underflow.weight > 0


@pytest.mark.parametrize("name", ["neighbors", "far_km", "bell_divisor", "code_base"])
def test_params_reject_invalid_values(name):
    with pytest.raises(ValueError, match=name):
        Params(**{name: 0})
