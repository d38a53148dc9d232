"""Tests for parsing prices and percentages from free text, using hand-computed expected values."""

import pyarrow.parquet as pq
from catalogwatch.functions.prices import amounts_in
from tests.support import day, evaluate, collect_tuples

EXPECTED_AMOUNTS = {
    "$1,439.00": [1439],
    "$1,796": [1796],
    "$149": [149],
    "$ 1,769.00 MXN": [1769],
    "$3,190.00 M.N.": [3190],
    "Desde $4,590.00": [4590],
    "669,00 $": [669],
    "10.890,00 $": [10_890],
    "1.234.567 $": [1_234_567],
    "$3,990.00 $1,795.50": [3990, 1795.5],
    "$1,429 $1,215": [1429, 1215],
    "$ 529.00 $ 132.25": [529, 132.25],
    "$ 1,899.00 MXN $ 1,424.25 MXN": [1899, 1424.25],
    "$309.00 M.N. $216.30 M.N.": [309, 216.3],
    "Desde $899.00 Desde $224.75": [899, 224.75],
    "3.190,00 $ 2.392,50 $": [3190, 2392.5],
    "$44.70 70% desc.": [44.7],
    "$2,842 -25 %": [2842],
    "37,25 $ 75% desc.": [37.25],
    "1.647,50 $ -75 %": [1647.5],
    "329,00 $ 82,25 $ y 150% en puntos": [329, 82.25],
    "Paquete de 3 $ 299.00": [299],
    "Ahora $99.": [99],
    "Consultar 75% desc.": [],
    "": [],
    None: None,
}


def make_cards(day_offset: int, *price_texts: str) -> list[dict]:
    return [
        {
            "prefix": "shop",
            "stamp": day(day_offset),
            "row_no": i,
            "pid": str(i),
            "price_raw": text,
        }
        for i, text in enumerate(price_texts)
    ]


def test_parses_amounts_in_all_formats(spark):
    assert (
        dict(zip(EXPECTED_AMOUNTS, evaluate(spark, amounts_in, list(EXPECTED_AMOUNTS))))
        == EXPECTED_AMOUNTS
    )
