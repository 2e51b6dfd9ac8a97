"""SDG screening: which papers of a staff roster concern a Sustainable
Development Goal?

A paper qualifies when its ``pub_year`` (stripped: an optional sign and
ASCII digits) equals the year asked for, or lies in a range, and its
lower-cased title contains one of the keyword phrases as a plain substring.
A short keyword list is a size-checked literal in native expressions; a long
one is an automaton that reads each title once.

Join order follows the data sizes: the roster (a faculty list) restricts
profiles, profiles restrict stubs, and only then are the stubs joined to
the current papers, whose year and keyword tests run before that join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import text, udfs
from ..operators import current, dims
from ..session import materialize
from ..sources.lists import load_roster
from ..sources.tables import Tables

SDG_YEAR = 2024
NO_AFFILIATION = "Tidak tersedia"
SDG_BIB_FIELDS = ("title", "pub_year")

# Report headings of the SDG workbook, in column order.
SDG_HEADINGS = {
    "author": "Author",
    "title": "Title",
    "year": "Year",
    "citations": "Citations",
    "affiliation": "Affiliation",
    "scholar_url": "Scholar URL",
}

# Keywords that one automaton holds (some hundred bytes each).
KEYWORDS_PER_AUTOMATON = 1_000_000

FOUND_TYPE = "array<struct<keyword:string,lang:string>>"


def keyword_list(keywords: DataFrame) -> list | DataFrame:
    """The (keyword, lang) rows if they are few enough to ship to the
    executors, else the table itself."""
    pairs = keywords.select("keyword", "lang").where(F.col("keyword").isNotNull())
    rows = dims.small_list(pairs)
    return pairs if rows is None else rows


def with_keywords(papers: DataFrame, title: str, keywords: list | DataFrame) -> DataFrame:
    """``papers`` and ``found``: the (keyword, lang) pairs that the lower-cased
    title contains, none for a NULL title.

    A short list is tested as a literal.  A long one becomes an automaton that
    reads each distinct title once."""
    none = F.array().cast(FOUND_TYPE)
    lowered = F.lower(F.col(title))
    if isinstance(keywords, list):
        pairs = [F.struct(F.lit(r.keyword).alias("keyword"), F.lit(r.lang).alias("lang")) for r in keywords]
        found = F.filter(F.array(*pairs).cast(FOUND_TYPE), lambda k: F.instr(lowered, k["keyword"]) > 0)
        return papers.withColumn("found", F.when(lowered.isNotNull(), found).otherwise(none))
    titles = papers.select(lowered.alias("title")).where(F.col("title").isNotNull()).distinct()
    found = (
        dims.in_blocks(
            materialize(titles, "keyword-titles"),
            keywords.select("keyword", "lang"),
            udfs.keywords_in_titles,
            "title string, keyword string, lang string",
            items_per_part=KEYWORDS_PER_AUTOMATON,
        )
        .groupBy(F.col("title").alias("_title"))
        .agg(F.collect_list(F.struct("keyword", "lang")).alias("found"))
    )
    return (
        papers.withColumn("_title", lowered)
        .join(found, "_title", "left")
        .drop("_title")
        .withColumn("found", F.coalesce("found", none))
    )


def pub_year_int(c) -> Column:
    """Integer publication year of a stripped sign-and-digits text, else
    NULL."""
    return text.parse_int(c)


def sdg_papers(
    current_papers: DataFrame, keywords: list | DataFrame, year_from: int, year_to: int
) -> DataFrame:
    """Current papers whose pub_year is in range and whose title matches."""
    y = pub_year_int(F.col("bib.pub_year"))
    papers = current_papers.where(F.col("bib").isNotNull() & y.between(year_from, year_to))
    return with_keywords(papers, "bib.title", keywords).where(F.size("found") > 0).drop("found")


def sdg_report(
    t: Tables,
    year_from: int = SDG_YEAR,
    year_to: int | None = None,
) -> DataFrame:
    """One row per roster row and qualifying paper of its profile.

    Columns: scholar_id, pub_id, author, title, year, citations,
    affiliation, scholar_url.  Repeated roster rows repeat their rows."""
    year_to = year_from if year_to is None else year_to
    kws = keyword_list(t.keywords)
    roster, _ = load_roster(t.roster)
    profiles = current.current_profiles(t.profiles, ("scholar_id", "affiliation"))
    roster = roster.join(profiles, "scholar_id", "inner")
    stubs = t.pub_stubs.select("scholar_id", "pub_id").join(
        roster.select("scholar_id").distinct(), "scholar_id", "left_semi"
    )
    # Only the roster's listed papers are merged: cut the raw rows first.
    stubs = materialize(stubs, "sdg-stubs")
    papers = current.current_papers_of(t.publications, stubs, ("pub_id", "bib", "num_citations"), SDG_BIB_FIELDS)
    hits = sdg_papers(papers, kws, year_from, year_to).join(stubs, "pub_id", "inner")
    rows = roster.join(hits, "scholar_id", "inner")
    return rows.select(
        "scholar_id",
        "pub_id",
        F.col("name").alias("author"),
        F.col("bib.title").alias("title"),
        F.col("bib.pub_year").alias("year"),
        F.coalesce(F.col("num_citations"), F.lit(0)).cast("long").alias("citations"),
        F.coalesce(F.col("affiliation"), F.lit(NO_AFFILIATION)).alias("affiliation"),
        text.scholar_search_url(F.col("bib.title")).alias("scholar_url"),
    )


def sdg_rejects(t: Tables) -> DataFrame:
    """Roster rows, listed papers and fetched papers the SDG job set aside.

    Columns: roster_id, scholar_id, pub_id, reason."""
    roster = t.roster.select(
        F.col("scholar_id").alias("roster_id"), text.strip("scholar_id").alias("scholar_id")
    )
    blank = roster.where(F.col("scholar_id").isNull() | (F.col("scholar_id") == "")).select(
        "roster_id",
        F.lit(None).cast("string").alias("scholar_id"),
        F.lit(None).cast("string").alias("pub_id"),
        F.lit("blank_id").alias("reason"),
    )
    loaded = roster.where(F.col("scholar_id").isNotNull() & (F.col("scholar_id") != ""))
    profiles = current.current_profiles(t.profiles, ("scholar_id",)).select("scholar_id")
    not_found = loaded.join(profiles, "scholar_id", "left_anti").select(
        "roster_id", "scholar_id", F.lit(None).cast("string").alias("pub_id"), F.lit("profile_not_found").alias("reason")
    )
    found = loaded.join(profiles, "scholar_id", "left_semi")
    stubs = t.pub_stubs.select("scholar_id", "pub_id").join(
        found.select("scholar_id").distinct(), "scholar_id", "left_semi"
    )
    stubs = materialize(stubs, "sdg-stubs")
    papers = current.current_papers_of(t.publications, stubs, ("pub_id", "bib"), ("pub_year",))
    py = F.col("bib.pub_year")
    paper_reason = (
        F.when(F.col("_fetched").isNull(), F.lit("publication_not_found"))
        .when(F.col("bib").isNull(), F.lit("missing_bib"))
        .when(py.isNotNull() & (py != "") & ~text.is_int_text(py), F.lit("invalid_year"))
    )
    per_stub = (
        stubs.join(papers.withColumn("_fetched", F.lit(True)), "pub_id", "left")
        .select("scholar_id", "pub_id", paper_reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )
    stub_rows = found.join(per_stub, "scholar_id", "inner").select("roster_id", "scholar_id", "pub_id", "reason")
    return blank.unionByName(not_found).unionByName(stub_rows)


def sdg_by_profile(t: Tables, year: int = SDG_YEAR) -> DataFrame:
    """Per current profile: distinct qualifying papers and their citations."""
    kws = keyword_list(t.keywords)
    papers = current.current_papers(t.publications, ("pub_id", "bib", "num_citations"), bib_fields=SDG_BIB_FIELDS)
    hits = sdg_papers(papers, kws, year, year).select("pub_id", "num_citations")
    profiles = current.current_profiles(t.profiles, ("scholar_id",)).select("scholar_id")
    stubs = t.pub_stubs.select("scholar_id", "pub_id").join(profiles, "scholar_id", "left_semi")
    per_paper = stubs.join(hits, "pub_id", "inner").dropDuplicates(["scholar_id", "pub_id"])
    return per_paper.groupBy("scholar_id").agg(
        F.count("*").alias("n_papers"),
        F.sum(F.coalesce(F.col("num_citations"), F.lit(0))).cast("long").alias("citations"),
    )


def sdg_title_keywords(t: Tables) -> DataFrame:
    """Every current paper and keyword contained in its lower-cased title."""
    papers = current.current_papers(t.publications, ("scholar_id", "pub_id", "bib"), bib_fields=("title",))
    return with_keywords(papers, "bib.title", keyword_list(t.keywords)).select(
        "scholar_id", "pub_id", F.explode("found").alias("k")
    ).select("scholar_id", "pub_id", "k.keyword", "k.lang")


def sdg_keyword_counts(t: Tables) -> DataFrame:
    """Papers per keyword and publication year (counts above 0)."""
    papers = current.current_papers(t.publications, ("pub_id", "bib"), bib_fields=SDG_BIB_FIELDS)
    year = pub_year_int(F.col("bib.pub_year"))
    per = with_keywords(papers, "bib.title", keyword_list(t.keywords)).select(
        year.alias("year"), F.explode(F.array_distinct("found.keyword")).alias("keyword")
    )
    return per.where(F.col("year").isNotNull()).groupBy("keyword", "year").agg(F.count("*").alias("n_papers"))
