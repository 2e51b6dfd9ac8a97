"""Native column rules: author splitting, year parsing, name keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pubsentry.functions import text
from pubsentry.plans.audit import year_label


def _eval(spark, values, fn, typ="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {typ}")
    return [r.o for r in df.select("i", fn(F.col("v")).alias("o")).orderBy("i").collect()]


def test_split_authors(spark):
    cases = [
        (None, []),
        ("", []),
        ("  ", [""]),
        ("\tA and B & C, D ", ["A", "B", "C", "D"]),
        ("A, B, and C", ["A", "B", "and C"]),
        ("A,B AND C; D", ["A,B AND C; D"]),
        ("A,  B", ["A", " B"]),
        ("A, , B", ["A", "", "B"]),
    ]
    got = _eval(spark, [c[0] for c in cases], text.split_authors)
    assert got == [c[1] for c in cases]


def test_year_labels_and_parsing(spark):
    values = [None, "", "  ", "0", "2021", "2022", " 2024 ", "02024", "2024.0", "2025", "2026", " n.d. ", "+7", "2_023"]
    labels = _eval(spark, values, year_label)
    assert labels == [
        "Tidak Diketahui", "Tidak Diketahui", "", "0", "2021", "2022", "2024", "2024",
        "2024.0", "2025", "2026", "n.d.", "7", "2_023",
    ]
    ints = _eval(spark, values, text.parse_int)
    assert ints == [None, None, None, 0, 2021, 2022, 2024, 2024, None, 2025, 2026, None, 7, None]


def test_strip_is_unicode_aware(spark):
    # Padding made up for the test: no-break space, tab, information separator.
    got = _eval(spark, ["  ab c\t\x1f", None, "   "], text.strip)
    assert got == ["ab c", None, ""]


@pytest.mark.parametrize(
    "name,key",
    [
        ("Dr. Andi Budi, M.Pd.", "andi budi"),
        ("  PROF. DR. H. Siti   Aminah ", "siti aminah"),
        ("Nur'aini Hasanah", "nur aini hasanah"),
        ("José Müller", "josé müller"),
        ("Dr.", ""),
        (None, None),
    ],
)
def test_person_name_key(spark, name, key):
    assert _eval(spark, [name], text.person_name_key) == [key]


def test_search_url(spark):
    got = _eval(spark, ["Climate Change & Poverty"], text.scholar_search_url)
    assert got == ["https://scholar.google.com/scholar?oi=bibs&hl=en&q=Climate+Change+&+Poverty"]
