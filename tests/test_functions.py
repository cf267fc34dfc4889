import numpy as np
import pytest

from regulars.functions import formulas, text
from regulars.functions.matrices import map_rows, to_double_array
from tests.helpers import to_pandas, spark_frame

# All email addresses are synthetic.
TEXT_CASES = {
    text.trim_space: {
        "\t\u00a0a \u2003b\u3000\r\n": "a \u2003b",
        "\u0085 ": "",
        "\u200ba": "\u200ba",
        f"a{' ' * 200_000}b ": f"a{' ' * 200_000}b",
    },
    text.title_case: {
        "old-TOWN": "Old-Town",
        "d'ÉRA 2nd_x": "D'Éra 2Nd_X",
        "नगरpur": "नगरPur",
        "": "",
    },
    text.digits_as_number: {
        "Rs. 1,200.50": 120050,
        "₹ २५०": None,
        "9" * 18: 10**18 - 1,
        "0" * 19: None,
        "": None,
    },
    text.plain_decimal: {
        " 4.2 ": 4.2,
        "4": 4.0,
        "4.": None,
        "-4": None,
        "4,1": None,
        "1e1": None,
        "NaN": None,
        "4\n": None,
    },
    text.email_address: {
        "  Ann@Example.org ": "Ann@Example.org",
        "a b@example.org": None,
        "a@b@example.org": None,
        "@example.org": None,
        "ann@": None,
    },
}


@pytest.mark.parametrize("function", TEXT_CASES, ids=lambda function: function.__name__)
def test_text_function(spark, function):
    expected = {**TEXT_CASES[function], None: None}
    input_df = spark_frame(spark, given=list(expected))
    assert dict(input_df.select("given", function("given")).collect()) == expected


def test_double_literals_round_trip_exactly(spark):
    values = (0.1 + 0.2, -1e-300, 1.5e300, np.float64(1) / 3)
    assert (
        tuple(spark.range(1).selectExpr(*map(formulas.double, values)).first())
        == values
    )


def test_random_draws_match_distributions_regardless_of_partitioning(spark):
    draw_exprs = (
        f"{formulas.uniform_draw(7, 'id')} AS u",
        f"{formulas.normal_draw(7, 'id')} AS z",
    )
    first, second = (
        to_pandas(
            spark.range(0, 20_000, 1, num_partitions).selectExpr("id", *draw_exprs),
            "id",
        )
        for num_partitions in (1, 5)
    )
    assert first.equals(second)
    assert np.allclose(first.u.quantile([0.1, 0.5, 0.9]), [0.1, 0.5, 0.9], atol=0.01)
    assert np.allclose(
        [first.z.mean(), first.z.std(), first.z.corr(first.u)], [0, 1, 0], atol=0.03
    )


def test_matrix_kernels_receive_nulls_as_nan(spark):
    input_df = spark_frame(spark, a=[1, None], b=[2.0, 3.0])
    mapped_df = input_df.select(
        map_rows(
            lambda matrix: np.nan_to_num(matrix, nan=9), to_double_array(["a", "b"])
        )
    )
    assert sorted(values for (values,) in mapped_df.collect()) == [[1, 2], [9, 3]]
