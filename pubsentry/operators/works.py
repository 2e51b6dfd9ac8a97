"""Whose work is it?  Jobs that turn audited papers into a register of works,
corrected profile figures and the likely owners of misplaced papers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import text
from ..session import materialize
from . import authorship, dims
from .screening import match_affiliation, staff_profiles
from .duplicates import paper_keys
from .reviews import latest_reviews


def work_register(own_papers: DataFrame, biblio_records: DataFrame) -> DataFrame:
    """Each work once, however many profiles list it.

    ``own_papers`` has one row per profile and paper: scholar_id, title and
    year as stored, num_citations, and whether it is on topic.  Papers with
    equal title and year keys are one work, on topic if any of them is;
    papers without a title are left out.
    The DOI is the smallest one of the second source's records with the same
    title key and year."""
    papers = own_papers.where(text.strip("title") != "").select(
        text.title_key("title").alias("title_key"),
        F.coalesce(text.strip("year"), F.lit("")).alias("year_key"),
        "scholar_id",
        "title",
        "num_citations",
        "on_topic",
    )
    works = papers.groupBy("title_key", "year_key").agg(
        F.min("title").alias("title"),
        F.array_sort(F.collect_set("scholar_id")).alias("scholar_ids"),
        F.count("*").alias("n_papers"),
        F.max("num_citations").alias("citations"),
        F.max("on_topic").alias("sdg"),
    )
    dois = biblio_records.groupBy(text.title_key("title").alias("title_key"), F.col("year").alias("_year")).agg(
        F.min("doi").alias("doi")
    )
    return (
        works.withColumn("_year", text.digits_int("year_key"))
        .join(dois, ["title_key", "_year"], "left")
        .select("title_key", "year_key", "title", "scholar_ids", "n_papers", "citations", "doi", "sdg")
    )


def corrected_metrics(
    current_profiles: DataFrame,
    pub_stubs: DataFrame,
    current_papers: DataFrame,
    reviews: DataFrame,
    threshold: float = authorship.AUTHOR_THRESHOLD,
) -> DataFrame:
    """Paper count, citations and h-index of each profile, as listed and after
    foreign papers and repeated titles are taken off.

    A committee verdict decides whether a paper is the owner's; without one
    the author test does.  Of the owner's papers with one title, whatever
    their year, the most cited stays; papers without a title all stay.

    The h-index is read off the number of papers per citation count, so the
    papers of a very large profile are never sorted in one task."""
    listed = pub_stubs.select("scholar_id", "pub_id").join(
        current_papers.select("pub_id", "bib", "num_citations"), "pub_id"
    )
    papers = authorship.papers_with_owner(current_profiles, listed).join(
        latest_reviews(reviews).select("scholar_id", "pub_id", "verdict"), ["scholar_id", "pub_id"], "left"
    )
    papers = papers.withColumn("pieces", authorship.author_pieces("bib.author"))
    best = authorship.best_of(authorship.score_authors("owner_name", "pieces"))
    title = text.title_key("bib.title")
    papers = materialize(
        papers.select(
            "scholar_id",
            F.coalesce(F.col("num_citations"), F.lit(0)).alias("cites"),
            F.when(F.col("verdict").isin("own", "foreign"), F.col("verdict") == "own")
            .otherwise(best >= F.lit(threshold))
            .alias("own"),
            F.when(title != "", title).alias("title_key"),
            F.when(title != "", F.lit(None)).otherwise(F.col("pub_id")).alias("untitled"),
        ),
        "metric-papers",
    )
    kept = papers.where("own").groupBy("scholar_id", "title_key", "untitled").agg(F.max("cites").alias("cites"))
    both = papers.select("scholar_id", F.lit(False).alias("own"), "cites").unionByName(
        kept.select("scholar_id", F.lit(True).alias("own"), "cites")
    )
    counts = both.groupBy("scholar_id", "own", "cites").agg(F.count("*").alias("n"))
    cited_more = Window.partitionBy("scholar_id", "own").orderBy(F.col("cites").desc())
    counts = counts.withColumn("h", F.least("cites", F.sum("n").over(cited_more)))

    def total(value: Column, own: bool, how=F.sum) -> Column:
        return F.coalesce(how(F.when(F.col("own") == own, value)), F.lit(0)).cast("long")

    papers_n, cites = F.col("n"), F.col("n") * F.col("cites")
    return counts.groupBy("scholar_id").agg(
        total(papers_n, False).alias("papers"),
        total(cites, False).alias("citations"),
        total(F.col("h"), False, F.max).alias("h_index"),
        total(papers_n, True).alias("own_papers"),
        total(cites, True).alias("own_citations"),
        total(F.col("h"), True, F.max).alias("own_h_index"),
    )


def find_paper_owners(
    current_profiles: DataFrame, current_papers: DataFrame, threshold: float = authorship.AUTHOR_THRESHOLD
) -> DataFrame:
    """Profiles of people among the authors of papers that do not name their
    own profile's owner.

    Names are compared by their keys (no titles, punctuation or case), and
    only keys of two or more words count.  ``n_namesakes`` is the number of
    profiles with the candidate's key: above 1 the owner is uncertain.
    ``already_listed`` says whether the candidate has a paper with the same
    title and year."""
    papers = authorship.papers_with_owner(current_profiles, current_papers).withColumn(
        "pieces", authorship.author_pieces("bib.author")
    )
    scores = authorship.score_authors("owner_name", "pieces")
    keys = F.array_distinct(F.transform("pieces", lambda p: text.person_name_key(p)))
    mentions = (
        papers.where(authorship.best_of(scores) < F.lit(threshold))
        .select(
            "pub_id",
            "scholar_id",
            text.title_key("bib.title").alias("title_key"),
            F.coalesce(text.strip("bib.year"), F.lit("")).alias("year_key"),
            F.explode(keys).alias("name_key"),
        )
        .where(F.col("name_key").contains(" "))
    )
    people = materialize(
        authorship.normalize_person_names(current_profiles)
        .where(F.col("name_key").contains(" "))
        .select("name_key", F.col("scholar_id").alias("owner_id")),
        "people",
    )
    namesakes = people.groupBy("name_key").agg(F.count("*").alias("n_namesakes"))
    held = (
        paper_keys(current_papers)
        .where("title_key <> ''")
        .select(F.col("scholar_id").alias("owner_id"), "title_key", "year_key", F.lit(True).alias("held"))
        .distinct()
    )
    return (
        mentions.join(people, "name_key")
        .where("owner_id <> scholar_id")
        .join(namesakes, "name_key")
        .join(held, ["owner_id", "title_key", "year_key"], "left")
        .select(
            "pub_id",
            "scholar_id",
            "owner_id",
            "n_namesakes",
            F.coalesce("held", F.lit(False)).alias("already_listed"),
        )
    )


def institution_output(works: DataFrame, current_profiles: DataFrame, targets: DataFrame) -> DataFrame:
    """What each institution publishes, per year and in total.

    ``works`` is the register of works.  A work counts once for each
    institution that one of its owners is closest to, and once in the row for
    all.  The h-index is read off the number of works per citation count, so
    no task sorts the works of a large institution."""
    nearest = match_affiliation(current_profiles, targets).select(F.col("affiliation").alias("_affiliation"), F.col("best_target").alias("institution"))
    homes = (
        current_profiles.select("scholar_id", F.coalesce("affiliation", F.lit("")).alias("_affiliation"))
        .join(nearest, "_affiliation")
        .select("scholar_id", "institution")
    )
    works = materialize(
        works.select(
            F.struct("title_key", "year_key").alias("work"),
            text.parse_int("year_key").alias("year"),
            F.coalesce("citations", F.lit(0)).alias("cites"),
            F.col("sdg").cast("long").alias("sdg"),
            "scholar_ids",
        ),
        "output-works",
    )
    owned = materialize(
        works.select("work", "year", "cites", "sdg", F.explode("scholar_ids").alias("scholar_id")).join(homes, "scholar_id"),
        "output-owned",
    )
    none = F.lit(None)
    levels = F.explode(
        F.array(
            F.struct(F.lit("year").alias("level"), "institution", "year"),
            F.struct(F.lit("institution").alias("level"), "institution", none.cast("int").alias("year")),
        )
    ).alias("at")
    overall = F.struct(F.lit("all").alias("level"), none.cast("string").alias("institution"), none.cast("int").alias("year")).alias("at")

    credited = owned.select("work", "institution", "year", "cites", "sdg").distinct().select(levels, "cites", "sdg")
    counts = credited.union(works.select(overall, "cites", "sdg")).groupBy("at", "cites").agg(
        F.count("*").alias("works"), F.sum("sdg").alias("sdg_works")
    )
    cited_more = Window.partitionBy("at").orderBy(F.desc("cites"))
    zero = F.lit(0).cast("long")
    per_count = counts.select(
        "at", "works", "sdg_works", zero.alias("researchers"), (F.col("works") * F.col("cites")).alias("citations"),
        F.least("cites", F.sum("works").over(cited_more)).alias("h_index"),
    )
    everyone = works.select(overall, F.explode("scholar_ids").alias("scholar_id"))
    people = owned.select(levels, "scholar_id").union(everyone).distinct().groupBy("at").agg(F.count("*").alias("researchers"))
    people = people.select("at", zero.alias("works"), zero.alias("sdg_works"), "researchers", zero.alias("citations"), zero.alias("h_index"))
    # The row for all is there even if no institution has a work.
    always = works.sparkSession.range(1).select(overall, *[zero.alias(c) for c in per_count.columns[1:]])
    sums = [F.sum(c).alias(c) for c in ("works", "sdg_works", "researchers", "citations")]
    rows = per_count.union(people).union(always).groupBy("at").agg(*sums, F.max("h_index").alias("h_index"))
    return rows.select("at.*", "works", "sdg_works", "researchers", "citations", "h_index")


def unlisted_works(
    current_profiles: DataFrame,
    targets: DataFrame,
    pub_stubs: DataFrame,
    current_papers: DataFrame,
    biblio_records: DataFrame,
) -> DataFrame:
    """Works that the second source credits to a staff member by name and
    whose title their profile does not list.

    Names are compared by their keys, of two words or more.  ``n_namesakes``
    counts the profiles with the key: above 1 the credit is uncertain.

    Records and lists meet by name and title, whoever bears the name; only what
    is found is given to each namesake."""
    named = lambda people: authorship.normalize_person_names(people).where(F.col("name_key").contains(" "))
    staff = named(staff_profiles(current_profiles, targets)).select("scholar_id", "name_key")
    namesakes = named(current_profiles).groupBy("name_key").agg(F.count("*").alias("n_namesakes"))
    people = materialize(staff.join(namesakes, "name_key"), "staff-names")
    credits = biblio_records.select(
        text.title_key("title").alias("title_key"),
        "year",
        "doi",
        F.explode(F.array_distinct(F.transform("authors", lambda a: text.person_name_key(a)))).alias("name_key"),
    ).where("title_key <> ''")
    people = dims.broadcast_if_bounded(people, dims.bounded_count(people))
    credited = (
        credits.join(people.select("name_key"), "name_key", "left_semi")
        .groupBy("name_key", "title_key")
        .agg(F.min("year").alias("year"), F.min("doi").alias("doi"))
    )
    listed = (
        pub_stubs.select("scholar_id", "pub_id")
        .join(people.select("scholar_id", "name_key"), "scholar_id")
        .join(current_papers.select("pub_id", text.title_key("bib.title").alias("title_key")), "pub_id")
        .groupBy("name_key", "title_key")
        .agg(F.collect_set("scholar_id").alias("listing"))
    )
    has_it = F.coalesce(F.array_contains("listing", F.col("scholar_id")), F.lit(False))
    return (
        credited.join(listed, ["name_key", "title_key"], "left")
        .join(people, "name_key")
        .where(~has_it)
        .select("scholar_id", "title_key", "year", "doi", "n_namesakes")
    )
