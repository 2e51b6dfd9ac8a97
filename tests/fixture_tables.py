"""A small hand-built set of snapshot tables with known answers.

All rows are made up for the tests: an invented institution, invented
people and invented papers.  Expected results follow from the score
definitions (token-sort >= 75 for affiliations, token-set >= 80 for
authors, partial > 75 for venues), several of which sit exactly on a
threshold.
"""

from __future__ import annotations

from datetime import datetime

from pubsentry.sources.tables import SCHEMAS, Tables

T = "Universitas Islam Negeri Tirta Kencana"
STUDENT_MARKER = "student.uin-tirta.example"
TS = datetime(2025, 1, 1)


def _bib(title, author, journal, year):
    return (title, author, journal, year, year, None, None)


PROFILES = [
    ("u1", "Andi Budi", T, "@uin-tirta.example", None, 10, TS),
    ("u2", "Siti Aminah", f"Fakultas {T} Yogyakarta", None, None, 5, TS),
    ("u3", "Dewi Lestari", T, "@Student.UIN-Tirta.example", None, 1, TS),
    ("u4", "Rahmat Hidayat", "UIN Tirta Kencana", "@uin-tirta.example", None, 1, TS),
    ("u5", "Nur Hasanah", T, "@uin-tirta.example", None, 1, TS),
    ("u6", None, T, "@uin-tirta.example", None, 1, TS),
]

STUBS = {
    "u1": ["a1", "a2", "a3", "a4", "a5"],
    "u2": ["b1", "b2", "b3", "b4"],
    "u5": ["c1"],
}

PAPERS = [
    ("u1", "a1", _bib("Climate Change & Poverty", "Andi Budi and Siti Aminah", "Jurnal Tirta Kencana", "2024"), 12),
    ("u1", "a2", _bib("Graph Colouring", "A Budi, John Smith", "Nature", "2022"), 3),
    ("u1", "a3", _bib("Iklim Organisasi Sekolah", "A. Budi & John Smith", "Islam", "2024"), None),
    ("u1", "a4", _bib("Poverty Lines", "John Smith", "Tita", "2021"), 0),
    ("u1", "a5", None, None),
    ("u2", "b1", _bib("Air Bersih Desa", "Aminah, Siti", "Jurnal Tirta Kencana", "n.d."), 1),
    ("u2", "b2", _bib("A Partnership Model", "S Aminah", "IEEE Access", "2024"), 7),
    ("u2", "b3", _bib("Clean Energy", "Siti Aminah", "Tirta Kencana", "2026"), 0),
    ("u5", "c1", _bib("Ekonomi Hijau", "Nur Hasanah", None, "2025"), 2),
]

HITS = ["u1", "u2", "u3", "u9", "u5", "u4", "u6", "u1"]

EXCLUSIONS = ["  NUR HASANAH ", "nur hasanah", None]

ROSTER = [(" u1 ", " Dr. Andi Budi "), ("u2", "Siti Aminah"), ("u9", "Nobody")]

KEYWORDS_EN = ["climate change", "poverty", "clean energy", "partnerships"]
KEYWORDS_ID = ["air bersih", "ekonomi hijau", "iklim"]


def tables(spark) -> Tables:
    frames = {
        "targets": spark.createDataFrame([(T, "uin-tirta.example")], SCHEMAS["targets"]),
        "keywords": spark.createDataFrame(
            [(k, "en") for k in KEYWORDS_EN] + [(k, "id") for k in KEYWORDS_ID], SCHEMAS["keywords"]
        ),
        "search_hits": spark.createDataFrame(
            [(T, i + 1, sid, TS) for i, sid in enumerate(HITS)], SCHEMAS["search_hits"]
        ),
        "profiles": spark.createDataFrame(PROFILES, SCHEMAS["profiles"]),
        "pub_stubs": spark.createDataFrame(
            [(sid, i + 1, pid) for sid, pids in STUBS.items() for i, pid in enumerate(pids)],
            SCHEMAS["pub_stubs"],
        ),
        "publications": spark.createDataFrame(
            [(sid, pid, bib, cites, TS) for sid, pid, bib, cites in PAPERS], SCHEMAS["publications"]
        ),
        "roster": spark.createDataFrame(ROSTER, SCHEMAS["roster"]),
        "exclusions": spark.createDataFrame([(n,) for n in EXCLUSIONS], SCHEMAS["exclusions"]),
    }
    return Tables.from_frames(spark, **frames)
